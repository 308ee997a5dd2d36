WITH clock AS (SELECT max(detected_at) AS now FROM incident_tickets)
SELECT incident_id, service, severity, (epoch_us(now) - epoch_us(detected_at)) // 60000000 AS waiting_minutes,
       if(severity != 'medium' AND waiting_minutes >= 60, 'escalate', 'remind') AS next_step
FROM incident_tickets t, clock
WHERE severity IN ('medium', 'high', 'critical') AND waiting_minutes >= 15
  AND NOT EXISTS (FROM alert_actions a
                  WHERE a.incident_id = t.incident_id AND action_type IN ('acknowledged', 'resolved') AND ts <= now)
