WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
)
SELECT service, metric_name, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(15 * back) AS window_start,
       count(*) AS points, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM points, range(4) AS quarters(back) GROUP BY ALL
