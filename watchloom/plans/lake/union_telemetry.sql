SELECT DISTINCT 'log' AS type, log_id AS source_id, ts, service, trace_id, level, message, latency_ms FROM app_logs
UNION ALL BY NAME
SELECT DISTINCT 'metric' AS type, event_id AS source_id, ts, service, metric_name, value, unit FROM metric_samples
UNION ALL BY NAME
SELECT DISTINCT 'apm' AS type, sample_id AS source_id, ts, service, trace_id, latency AS latency_ms, cpu, memory,
       throughput
FROM apm_samples
