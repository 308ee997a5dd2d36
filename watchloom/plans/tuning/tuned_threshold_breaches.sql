WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
), normal AS (
    SELECT service, unnest(['cpu', 'memory']) AS metric_name, unnest([cpu, memory]) AS measure
    FROM (SELECT DISTINCT * FROM apm_samples WHERE NOT is_anomaly)
), safe AS (
    SELECT service, metric_name, candidate FROM normal, range(50, 101, 5) AS candidates(candidate)
    WHERE isfinite(measure) GROUP BY ALL HAVING avg((measure > candidate)::INT) < 0.05 OR candidate = 100
), limits AS (
    SELECT service, metric_name, min(candidate) AS tuned FROM safe GROUP BY ALL
)
SELECT event_id, service, metric_name, ts, value,
       coalesce(tuned, CASE metric_name WHEN 'cpu' THEN 90e0 WHEN 'memory' THEN 85e0 END) AS threshold
FROM points LEFT JOIN limits USING (service, metric_name) WHERE value > threshold
