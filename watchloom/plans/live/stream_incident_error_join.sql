WITH lines AS (
    SELECT DISTINCT * FROM app_logs WHERE ts IS NOT NULL AND service IS NOT NULL
)
SELECT incident_id, log_id, status, epoch(ts - started_at) AS offset_seconds
FROM incident_tickets t JOIN lines USING (service)
WHERE status >= 500 AND ts BETWEEN t.started_at - INTERVAL 5 MINUTE AND t.started_at + INTERVAL 5 MINUTE
