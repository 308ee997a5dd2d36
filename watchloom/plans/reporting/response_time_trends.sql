WITH answers AS (
    SELECT incident_id, min(ts) FILTER (action_type = 'acknowledged') AS acknowledged_at,
           min(ts) FILTER (action_type = 'resolved') AS resolved_at
    FROM alert_actions JOIN incident_tickets USING (incident_id) WHERE ts >= detected_at GROUP BY ALL
)
SELECT coalesce(team, 'unassigned') AS team, detected_at::DATE AS day, count(*) AS incidents,
       count(resolved_at) AS resolved,
       avg(epoch(detected_at - started_at)) FILTER (detected_at >= started_at) AS mttd_seconds,
       avg(epoch(acknowledged_at - detected_at)) AS mtta_seconds, avg(epoch(resolved_at - detected_at)) AS mttr_seconds
FROM incident_tickets LEFT JOIN service_catalog USING (service) LEFT JOIN answers USING (incident_id)
GROUP BY ALL
