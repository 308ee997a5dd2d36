WITH alerts AS (
    SELECT incident_id, detected_at, coalesce(team, 'unassigned') AS team,
           date_trunc('hour', detected_at) AS hour_start,
           row_number() OVER (PARTITION BY hour_start, service, incident_type ORDER BY detected_at, incident_id) > 1
               AS repeats
    FROM incident_tickets LEFT JOIN service_catalog USING (service)
)
SELECT incident_id, team, hour_start,
       CASE WHEN repeats THEN 'duplicate'
            WHEN row_number() OVER (PARTITION BY team, hour_start, repeats
                ORDER BY detected_at, incident_id) <= 3 THEN 'sent'
            ELSE 'capped' END AS outcome
FROM alerts
