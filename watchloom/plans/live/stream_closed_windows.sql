-- The result when points are delivered in the order in which they were received.
WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
)
SELECT service, metric_name, date_trunc('hour', ts) AS window_start,
       count(*) AS points, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM points
WHERE received_at <= ts + INTERVAL 10 MINUTE
  AND window_start + INTERVAL 1 HOUR <= (SELECT max(received_at) - INTERVAL 10 MINUTE FROM points)
GROUP BY ALL
