WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
)
SELECT service, metric_name,
       row_number() OVER (PARTITION BY service, metric_name ORDER BY ts DESC, event_id DESC)::INT AS recency,
       event_id, ts, value
FROM points
WHERE ts > (SELECT max(ts) - INTERVAL 24 HOUR FROM points)
QUALIFY recency <= 60
