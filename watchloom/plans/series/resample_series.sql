WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
), buckets AS (
    SELECT service, metric_name, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, count(*) AS points,
           avg(value) AS value
    FROM points GROUP BY ALL
), grid AS (
    SELECT service, metric_name,
           unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 5 MINUTE)) AS bucket_start
    FROM buckets GROUP BY service, metric_name
)
SELECT grid.*, if(buckets.bucket_start = grid.bucket_start, points, 0) AS points, value
FROM grid ASOF JOIN buckets
  ON grid.service = buckets.service AND grid.metric_name = buckets.metric_name
      AND grid.bucket_start >= buckets.bucket_start
