-- The columns of stream_incidents_to_outbox other than the payload.
WITH changes AS (
    SELECT DISTINCT * FROM context_events WHERE kind IN ('deploy', 'config')
), errors AS (
    SELECT DISTINCT log_id, service, ts FROM app_logs WHERE upper(trim(level)) IN ('ERROR', 'CRITICAL')
), runbooks AS (
    SELECT DISTINCT * FROM wiki_pages
    WHERE space = 'runbooks' AND crawl_date = (SELECT max(crawl_date) FROM wiki_pages)
)
SELECT incident_id,
       unnest(CASE severity WHEN 'critical' THEN ['pagerduty', 'slack'] WHEN 'high' THEN ['jira', 'slack']
            WHEN 'medium' THEN ['slack'] ELSE ['log'] END) AS channel,
       CASE WHEN EXISTS (FROM changes c WHERE c.service = t.service AND kind = 'deploy'
                         AND starts_at BETWEEN t.started_at - INTERVAL 1 HOUR AND t.started_at) THEN 'deploy'
            WHEN EXISTS (FROM changes c WHERE c.service = t.service
                         AND starts_at BETWEEN t.started_at - INTERVAL 1 HOUR AND t.started_at) THEN 'config'
            WHEN EXISTS (FROM errors e WHERE e.service = t.service
                         AND ts BETWEEN t.started_at - INTERVAL 5 MINUTE
                             AND t.started_at + INTERVAL 5 MINUTE) THEN 'errors'
            ELSE 'unknown' END AS cause,
       (SELECT min(url) FROM runbooks WHERE list_contains(labels, t.service)) AS runbook_url
FROM incident_tickets t
