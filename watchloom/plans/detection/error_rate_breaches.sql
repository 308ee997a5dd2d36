WITH lines AS (
    SELECT DISTINCT * FROM app_logs WHERE ts IS NOT NULL AND service IS NOT NULL
)
SELECT service, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, count(status) AS requests,
       count(*) FILTER (status >= 500) AS errors, errors / requests AS error_rate
FROM lines GROUP BY service, bucket_start HAVING errors * 20 > requests
