WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
)
SELECT event_id, service, metric_name, ts, value,
       lag(value) OVER (PARTITION BY service, metric_name ORDER BY ts, event_id) AS previous_value,
       (value - previous_value) / abs(previous_value) AS rise
FROM points QUALIFY previous_value != 0 AND round(rise, 9) > 0.5
