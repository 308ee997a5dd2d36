WITH lines AS (
    SELECT DISTINCT * FROM app_logs WHERE ts IS NOT NULL AND service IS NOT NULL
)
SELECT service, date_trunc('hour', ts) AS hour_start, count(*) AS requests, count(*) FILTER (status >= 500) AS errors,
       errors / nullif(count(status), 0) AS error_rate,
       avg(latency_ms) FILTER (isfinite(latency_ms)) AS mean_latency_ms,
       quantile_cont(latency_ms, 0.95) FILTER (isfinite(latency_ms)) AS p95_latency_ms
FROM lines GROUP BY service, hour_start
