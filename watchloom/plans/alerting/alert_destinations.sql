-- The columns of dispatch_alerts other than the payload and its key.
WITH runbooks AS (
    SELECT DISTINCT * FROM wiki_pages
    WHERE space = 'runbooks' AND crawl_date = (SELECT max(crawl_date) FROM wiki_pages)
), defaults (severity, channel, target) AS (
    VALUES ('critical', 'pagerduty', 'on-call'), ('critical', 'slack', '#critical-alerts'),
    ('high', 'slack', '#alerts'),
           ('high', 'jira', 'ticket'), ('medium', 'slack', '#notifications')
), extras AS (
    SELECT service, unnest(routes, recursive := true) FROM service_catalog
), destinations AS (
    SELECT incident_id, coalesce(channel, 'log') AS channel, coalesce(target, 'log') AS target
    FROM incident_tickets LEFT JOIN defaults USING (severity)
    UNION
    SELECT incident_id, channel, target FROM incident_tickets t JOIN extras e USING (service)
    WHERE channel IS NOT NULL AND target IS NOT NULL
      AND (e.severity IS NULL OR e.severity = t.severity)
          AND (e.incident_type IS NULL OR e.incident_type = t.incident_type)
      AND (business_hours IS NULL OR business_hours = (isodow(detected_at) <= 5 AND hour(detected_at) BETWEEN 9 AND 16))
)
SELECT incident_id, channel, target,
       (SELECT shift.engineer FROM service_catalog c, unnest(on_call) AS s(shift)
        WHERE c.service = t.service AND shift.engineer IS NOT NULL
          AND shift.starts_at <= t.detected_at AND t.detected_at < coalesce(shift.ends_at, 'infinity')
        ORDER BY shift.starts_at DESC, shift.engineer LIMIT 1) AS engineer,
       (SELECT min(url) FROM runbooks WHERE list_contains(labels, t.service)) AS runbook_url
FROM incident_tickets t JOIN destinations USING (incident_id)
