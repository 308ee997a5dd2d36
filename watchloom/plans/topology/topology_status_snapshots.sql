WITH calls AS (
    SELECT DISTINCT service AS caller, callee FROM service_catalog, unnest(callees) AS c(callee)
    WHERE callee IS NOT NULL
), critical AS (
    SELECT date_trunc('hour', detected_at) AS hour_start, service FROM incident_tickets WHERE service IS NOT NULL
), services AS (
    SELECT service FROM service_catalog UNION SELECT callee FROM calls UNION SELECT service FROM critical
), snapshots AS (
    SELECT hour_start, list(service) AS failing FROM critical GROUP BY ALL
)
SELECT hour_start, service,
       CASE WHEN list_contains(failing, service) THEN 'critical'
            WHEN list_has_any(failing, (SELECT list(caller) FROM calls WHERE callee = service)) THEN 'degraded'
            WHEN list_has_any(failing, (SELECT list(callee) FROM calls WHERE caller = service)) THEN 'warning'
            ELSE 'healthy' END AS status
FROM snapshots, services
