WITH changes AS (
    SELECT DISTINCT * FROM context_events WHERE kind IN ('deploy', 'config')
), entries AS (
    SELECT incident_id, started_at AS ts, 'started' AS kind, NULL::BIGINT AS source_id FROM incident_tickets
    UNION SELECT incident_id, detected_at, 'detected', NULL FROM incident_tickets
    UNION SELECT incident_id, ended_at, 'ended', NULL FROM incident_tickets WHERE ended_at IS NOT NULL
    UNION SELECT incident_id, starts_at, 'change', context_id FROM incident_tickets t JOIN changes USING (service)
          WHERE starts_at BETWEEN t.started_at - INTERVAL 1 HOUR AND t.started_at
    UNION SELECT incident_id, ts, 'signal', signal_id FROM incident_tickets JOIN monitor_signals USING (service)
          WHERE flagged AND ts BETWEEN started_at AND coalesce(ended_at, 'infinity')
    UNION SELECT incident_id, ts, 'error', log_id FROM incident_tickets t JOIN app_logs USING (service)
          WHERE status >= 500 AND ts BETWEEN t.started_at - INTERVAL 5 MINUTE AND t.started_at + INTERVAL 5 MINUTE
    UNION SELECT incident_id, ts, 'action', action_id FROM incident_tickets JOIN alert_actions USING (incident_id)
)
SELECT incident_id, row_number() OVER in_order AS seq, ts, kind, source_id,
       epoch(ts - lag(ts) OVER in_order) AS gap_seconds
FROM entries WINDOW in_order AS (PARTITION BY incident_id ORDER BY ts, kind, source_id)
