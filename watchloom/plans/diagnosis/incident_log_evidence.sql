WITH lines AS (
    SELECT DISTINCT * FROM app_logs WHERE ts IS NOT NULL AND service IS NOT NULL
), telling AS (
    SELECT * REPLACE (upper(trim(level)) AS level) FROM lines WHERE upper(trim(level)) IN ('CRITICAL', 'ERROR', 'WARN')
)
SELECT incident_id,
       row_number() OVER (PARTITION BY incident_id
           ORDER BY level, abs(epoch_us(ts) - epoch_us(started_at)), log_id)::INT AS rank,
       log_id, ts, level, message
FROM incident_tickets t JOIN telling USING (service)
WHERE ts BETWEEN t.started_at - INTERVAL 5 MINUTE AND t.started_at + INTERVAL 5 MINUTE
QUALIFY rank <= 10
