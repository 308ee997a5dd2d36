WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
), buckets AS (
    SELECT service, metric_name, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, count(*) AS points,
           avg(value) AS value
    FROM points GROUP BY ALL
), calls AS (
    SELECT DISTINCT service AS caller, callee FROM service_catalog, unnest(callees) AS c(callee)
    WHERE callee IS NOT NULL
), shifted AS (
    SELECT service, lag_steps::INT AS lag_steps, bucket_start + to_minutes(5 * lag_steps) AS bucket_start, value
    FROM buckets, range(-6, 7) AS lags(lag_steps) WHERE metric_name = 'latency'
), by_lag AS (
    SELECT caller, callee, lag_steps, count(*) AS buckets, corr(a.value, b.value) AS correlation
    FROM calls
    JOIN shifted a ON a.service = callee
    JOIN buckets b ON b.service = caller AND b.metric_name = 'latency' AND b.bucket_start = a.bucket_start
    WHERE caller != callee
    GROUP BY ALL HAVING count(*) >= 12 AND least(max(a.value) - min(a.value), max(b.value) - min(b.value)) >= 1e-9
)
SELECT * FROM by_lag
QUALIFY row_number() OVER (PARTITION BY caller, callee
    ORDER BY round(correlation, 9) DESC, abs(lag_steps), lag_steps) = 1
