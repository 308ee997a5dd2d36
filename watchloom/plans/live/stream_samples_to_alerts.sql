WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
), history AS (
    SELECT *, count(*) OVER earlier AS predecessors, avg(value) OVER earlier AS baseline,
           if(min(value) OVER earlier < max(value) OVER earlier, stddev_samp(value) OVER earlier, NULL) AS spread
    FROM points WHERE received_at <= ts + INTERVAL 10 MINUTE
    WINDOW earlier AS (PARTITION BY service, metric_name ORDER BY ts, event_id
        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
), anomalies AS (
    SELECT * FROM history
    WHERE value > CASE metric_name WHEN 'cpu' THEN 90 WHEN 'memory' THEN 85 END
      AND predecessors >= 10 AND round(abs(value - baseline) / spread, 9) > 3
), marked AS (
    SELECT *, (ts <= lag(ts) OVER (PARTITION BY service ORDER BY ts) + INTERVAL 5 MINUTE) IS NOT TRUE AS opens
    FROM anomalies
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY service ORDER BY ts) AS incident FROM marked
), incidents AS (
    SELECT service, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS anomalies,
           list_sort(list(DISTINCT metric_name)) AS metrics,
           max(if(baseline = 0, 0, round(abs(value - baseline) / abs(baseline), 9))) AS deviation
    FROM numbered GROUP BY service, incident
)
SELECT * EXCLUDE (deviation),
       CASE WHEN deviation >= 2 THEN 'critical' WHEN deviation >= 1 THEN 'high' WHEN deviation >= 0.5 THEN 'medium'
            ELSE 'low' END AS severity,
       CASE severity WHEN 'critical' THEN ['pagerduty', 'slack'] WHEN 'high' THEN ['jira', 'slack']
            WHEN 'medium' THEN ['slack'] ELSE ['log'] END AS channels
FROM incidents
