WITH checks AS (
    SELECT service, metric_name, ts, max(received_at) AS decided_at,
           bool_or(family = 'ml' AND flagged IS TRUE)::INT AS ml,
           bool_or(family = 'statistical' AND flagged IS TRUE)::INT AS statistical,
           bool_or(family = 'rule' AND flagged IS TRUE)::INT AS rule
    FROM monitor_signals
    WHERE service IS NOT NULL AND metric_name IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), anomalies AS (
    SELECT * FROM checks WHERE ml + statistical + rule >= 2
), marked AS (
    SELECT *, (ts <= lag(ts) OVER (PARTITION BY service ORDER BY ts) + INTERVAL 5 MINUTE) IS NOT TRUE AS opens
    FROM anomalies
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY service ORDER BY ts) AS incident FROM marked
)
SELECT service, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS anomalies,
       list_sort(list(DISTINCT metric_name)) AS metrics,
       max(40 * ml + 35 * statistical + 25 * rule) / 100 AS confidence,
       sha256(to_json({'v0': service, 'v1': strftime(min(ts), '%Y-%m-%dT%H:%M:%S.%fZ')})::VARCHAR) AS incident_key
FROM numbered GROUP BY service, incident
