-- The columns of write_rca_reports that are not free text.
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
), runbooks AS (
    SELECT DISTINCT * FROM wiki_pages
    WHERE space = 'runbooks' AND crawl_date = (SELECT max(crawl_date) FROM wiki_pages)
), counted AS (
    SELECT *, (SELECT count(*) FROM errors e WHERE e.service = t.service
               AND ts BETWEEN t.started_at - INTERVAL 5 MINUTE AND t.started_at + INTERVAL 5 MINUTE) AS error_lines
    FROM incident_tickets t
)
SELECT incident_id, service,
       CASE WHEN EXISTS (FROM changes c WHERE c.service = t.service AND kind = 'deploy'
                         AND starts_at BETWEEN t.started_at - INTERVAL 1 HOUR AND t.started_at) THEN 'deploy'
            WHEN EXISTS (FROM changes c WHERE c.service = t.service
                         AND starts_at BETWEEN t.started_at - INTERVAL 1 HOUR AND t.started_at) THEN 'config'
            WHEN EXISTS (FROM calls JOIN incident_tickets other ON other.service = callee
                         WHERE caller = t.service AND callee != caller
                           AND other.started_at BETWEEN t.started_at - INTERVAL 10 MINUTE
                               AND t.started_at) THEN 'dependency'
            WHEN error_lines > 0 THEN 'errors' ELSE 'unknown' END AS cause,
       error_lines,
       ARRAY(SELECT DISTINCT if(caller = t.service, callee, caller) FROM within_two_calls
             WHERE t.service IN (caller, callee) AND caller != callee ORDER BY 1) AS blast_radius,
       ARRAY(SELECT DISTINCT url FROM runbooks WHERE list_contains(labels, t.service) ORDER BY 1) AS related_docs
FROM counted t
