WITH lake AS (
    SELECT DISTINCT event_id, ts, service, if(metric_name = 'cpu', value, NULL) AS cpu FROM metric_samples
    UNION ALL BY NAME SELECT DISTINCT log_id, ts, service, status FROM app_logs
    UNION ALL BY NAME SELECT DISTINCT sample_id, ts, service, cpu FROM apm_samples
)
SELECT ts::DATE AS day, service, count(event_id) AS metric_rows, count(log_id) AS log_rows,
       count(sample_id) AS apm_rows,
       count(*) FILTER (status >= 500) AS error_rows, max(cpu) FILTER (isfinite(cpu)) AS peak_cpu
FROM lake WHERE ts IS NOT NULL AND service IS NOT NULL GROUP BY ALL
