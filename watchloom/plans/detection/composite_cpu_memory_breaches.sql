WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
)
SELECT service, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start,
       max(value) FILTER (metric_name = 'cpu') AS max_cpu, max(value) FILTER (metric_name = 'memory') AS max_memory
FROM points GROUP BY ALL HAVING max_cpu > 90 AND max_memory > 85
