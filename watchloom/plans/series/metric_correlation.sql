WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
), buckets AS (
    SELECT service, metric_name, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, count(*) AS points,
           avg(value) AS value
    FROM points GROUP BY ALL
)
SELECT service, a.metric_name AS metric_a, b.metric_name AS metric_b, count(*) AS buckets,
       if(least(max(a.value) - min(a.value), max(b.value) - min(b.value)) >= 1e-9, corr(a.value, b.value), NULL)
           AS correlation
FROM buckets a JOIN buckets b USING (service, bucket_start)
WHERE a.metric_name < b.metric_name
GROUP BY ALL HAVING count(*) >= 12
