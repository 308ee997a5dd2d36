WITH spans AS (
    SELECT * FROM app_logs WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY log_id) = 1
), calls AS (
    SELECT DISTINCT service AS caller, callee FROM service_catalog, unnest(callees) AS c(callee)
    WHERE callee IS NOT NULL
), observed AS (
    SELECT parent.service AS caller, child.service AS callee, child.span_id, child.status, child.latency_ms
    FROM spans child JOIN spans parent ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
    WHERE parent.service IS NOT NULL AND child.service IS NOT NULL
)
SELECT caller, callee, count(calls.caller) > 0 AS declared, count(span_id) AS calls,
       count(*) FILTER (status >= 500) AS failed_calls, avg(latency_ms) FILTER (isfinite(latency_ms)) AS mean_latency_ms
FROM calls FULL JOIN observed USING (caller, callee) GROUP BY ALL
