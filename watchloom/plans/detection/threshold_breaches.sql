WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
)
SELECT event_id, service, metric_name, ts, value,
       CASE metric_name WHEN 'cpu' THEN 90e0 WHEN 'memory' THEN 85e0 END AS threshold
FROM points WHERE value > threshold
