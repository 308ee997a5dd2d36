WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
), marked AS (
    SELECT *, (lag(value) OVER in_order > 85 AND ts <= lag(ts) OVER in_order + INTERVAL 5 MINUTE) IS NOT TRUE AS opens
    FROM points WHERE metric_name = 'cpu'
    WINDOW in_order AS (PARTITION BY service ORDER BY ts, event_id)
), runs AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY service ORDER BY ts, event_id) AS run FROM marked WHERE value > 85
), lines AS (
    SELECT DISTINCT * FROM app_logs WHERE ts IS NOT NULL AND service IS NOT NULL
)
SELECT 'high_cpu' AS rule_name, event_id AS source_id, service, ts, value AS observed, true AS alert, true AS log_event
FROM runs QUALIFY ts >= min(ts) OVER (PARTITION BY service, run) + INTERVAL 10 MINUTE
UNION ALL
SELECT 'failed_access', log_id, service, ts,
       count(*) OVER (PARTITION BY service ORDER BY ts RANGE INTERVAL 10 MINUTE PRECEDING) AS observed, true, true
FROM lines WHERE status IN (401, 403) QUALIFY observed > 5
