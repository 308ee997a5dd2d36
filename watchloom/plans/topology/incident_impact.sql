WITH calls AS (
    SELECT DISTINCT service AS caller, callee FROM service_catalog, unnest(callees) AS c(callee)
    WHERE callee IS NOT NULL
), within_two_calls AS (
    SELECT caller, callee FROM calls
    UNION SELECT a.caller, b.callee FROM calls a JOIN calls b ON b.caller = a.callee
    UNION SELECT service, service FROM incident_tickets
)
SELECT incident_id, count(DISTINCT caller) AS services, count(DISTINCT trace_id) AS requests,
       count(DISTINCT trace_id) FILTER (status >= 500) AS failed_requests, count(DISTINCT user_id) AS users
FROM incident_tickets t
LEFT JOIN within_two_calls ON callee = t.service
LEFT JOIN app_logs l ON l.service = caller AND ts BETWEEN started_at AND coalesce(ended_at, 'infinity')
GROUP BY ALL
