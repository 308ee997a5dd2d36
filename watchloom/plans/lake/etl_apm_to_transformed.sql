WITH measures AS (
    SELECT sample_id, ts, service,
           unnest(['cpu', 'memory', 'latency', 'throughput']) AS metric_name,
           unnest([cpu, memory, latency, throughput]) AS value,
           unnest(['percent', 'percent', 'ms', 'rps']) AS unit
    FROM (SELECT DISTINCT * FROM apm_samples WHERE ts IS NOT NULL AND service IS NOT NULL)
)
SELECT sample_id, metric_name, ts AS timestamp, service AS service_id, value, unit, environment
FROM measures LEFT JOIN service_catalog USING (service)
WHERE isfinite(value)
