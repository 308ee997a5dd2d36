WITH changes AS (
    SELECT DISTINCT * FROM context_events WHERE kind IN ('deploy', 'config')
)
SELECT incident_id, context_id, kind, title, starts_at AS changed_at, epoch(started_at - starts_at) AS seconds_before
FROM incident_tickets t
LEFT JOIN changes c ON c.service = t.service AND starts_at BETWEEN started_at - INTERVAL 1 HOUR AND started_at
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY starts_at DESC, context_id DESC) = 1
