WITH calls AS (
    SELECT DISTINCT service AS caller, callee FROM service_catalog, unnest(callees) AS c(callee)
    WHERE callee IS NOT NULL
), within_two_calls AS (
    SELECT caller, callee FROM calls
    UNION SELECT a.caller, b.callee FROM calls a JOIN calls b ON b.caller = a.callee
    UNION SELECT service, service FROM incident_tickets
), changes AS (
    SELECT DISTINCT * FROM context_events WHERE kind IN ('deploy', 'config')
), errors AS (
    SELECT DISTINCT log_id, service, ts FROM app_logs WHERE upper(trim(level)) IN ('ERROR', 'CRITICAL')
), failures AS (
    SELECT t.incident_id, other.service, min(other.started_at) AS failed_at
    FROM incident_tickets t JOIN incident_tickets other
      ON other.started_at BETWEEN t.started_at - INTERVAL 30 MINUTE AND t.started_at + INTERVAL 30 MINUTE
    GROUP BY ALL
), candidates AS (
    SELECT t.incident_id, started_at, callee AS candidate, failed_at,
           min(failed_at) OVER (PARTITION BY t.incident_id) AS earliest
    FROM incident_tickets t
    JOIN within_two_calls ON caller = t.service
    LEFT JOIN failures f ON f.incident_id = t.incident_id AND f.service = callee
), scored AS (
    SELECT incident_id, candidate,
           40 * (failed_at IS NOT NULL AND NOT EXISTS (
                     FROM calls JOIN failures f ON f.service = callee
                     WHERE caller = candidate AND callee != caller AND f.incident_id = t.incident_id))::INT
           + 25 * ((failed_at = earliest) IS TRUE)::INT
           + 20 * (EXISTS (FROM changes WHERE service = candidate
                           AND starts_at BETWEEN t.started_at - INTERVAL 1 HOUR AND t.started_at))::INT
           + 15 * (EXISTS (FROM errors WHERE service = candidate
                           AND ts BETWEEN t.started_at - INTERVAL 5 MINUTE AND t.started_at + INTERVAL 5 MINUTE))::INT
                               AS score
    FROM candidates t
)
SELECT incident_id, row_number() OVER (PARTITION BY incident_id ORDER BY score DESC, candidate)::INT AS rank, candidate,
       score / 100 AS confidence
FROM scored WHERE score > 0 QUALIFY rank <= 3
