WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
), marked AS (
    SELECT *, (lag(value) OVER in_order > 90 AND ts <= lag(ts) OVER in_order + INTERVAL 5 MINUTE) IS NOT TRUE AS opens
    FROM points WHERE metric_name = 'cpu'
    WINDOW in_order AS (PARTITION BY service ORDER BY ts, event_id)
), runs AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY service ORDER BY ts, event_id) AS run FROM marked WHERE value > 90
)
SELECT first(event_id ORDER BY ts, event_id) AS first_event_id, service, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS points, max(value) AS peak
FROM runs GROUP BY service, run HAVING max(ts) >= min(ts) + INTERVAL 5 MINUTE
