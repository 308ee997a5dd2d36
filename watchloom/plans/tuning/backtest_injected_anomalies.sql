WITH planted AS (
    SELECT DISTINCT sample_id, ('0x' || md5('inject:' || trace_id)[:8])::BIGINT / 2 ** 32 < 0.07 AS injected,
           if(injected, round(80 + 20 * ('0x' || md5('cpu:' || sample_id)[:8])::BIGINT / 2 ** 32, 2), cpu) AS cpu,
           if(injected, round(85 + 15 * ('0x' || md5('memory:' || sample_id)[:8])::BIGINT / 2 ** 32, 2), memory)
               AS memory,
           if(injected, round(300 + 600 * ('0x' || md5('latency:' || sample_id)[:8])::BIGINT / 2 ** 32, 2), latency)
               AS latency,
           throughput
    FROM apm_samples WHERE trace_id IS NOT NULL AND NOT is_anomaly
)
SELECT *, ((isfinite(cpu) AND cpu > 90) OR (isfinite(memory) AND memory > 85)) IS TRUE AS caught FROM planted
