-- Which alerts of queue_complete_alerts are queued, and which are held back.
WITH defaults (severity, channel, target) AS (
    VALUES ('critical', 'pagerduty', 'on-call'), ('critical', 'slack', '#critical-alerts'),
           ('high', 'slack', '#alerts'), ('high', 'jira', 'ticket'), ('medium', 'slack', '#notifications')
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
), repeats AS (
    SELECT *, nullif(first(incident_id) OVER same_kind, incident_id) AS duplicate_of
    FROM incident_tickets JOIN destinations USING (incident_id) LEFT JOIN service_catalog USING (service)
    WINDOW same_kind AS (PARTITION BY channel, target, date_trunc('hour', detected_at), service, incident_type
                         ORDER BY detected_at, incident_id)
)
SELECT incident_id, channel, target,
       CASE WHEN duplicate_of IS NOT NULL THEN 'duplicate'
            WHEN count(*) FILTER (duplicate_of IS NULL) OVER same_team <= 3 THEN 'queued' ELSE 'capped' END AS outcome,
       duplicate_of
FROM repeats
WINDOW same_team AS (PARTITION BY channel, target, date_trunc('hour', detected_at), coalesce(team, 'unassigned')
                     ORDER BY detected_at, incident_id)
