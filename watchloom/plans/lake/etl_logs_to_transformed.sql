WITH lines AS (
    SELECT DISTINCT * FROM app_logs WHERE ts IS NOT NULL AND service IS NOT NULL
)
SELECT log_id, ts AS timestamp, ts::DATE AS log_date, service AS service_id, trace_id, span_id,
       if(upper(trim(level)) IN ('INFO', 'WARN', 'ERROR', 'CRITICAL'), upper(trim(level)), NULL) AS level,
       message, status, if(isfinite(latency_ms), latency_ms, NULL) AS latency_ms, environment, service_group
FROM lines LEFT JOIN service_catalog USING (service)
