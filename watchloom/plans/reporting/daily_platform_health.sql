WITH checks AS (
    SELECT service, metric_name, ts, max(received_at) AS decided_at,
           bool_or(family = 'ml' AND flagged IS TRUE)::INT AS ml,
           bool_or(family = 'statistical' AND flagged IS TRUE)::INT AS statistical,
           bool_or(family = 'rule' AND flagged IS TRUE)::INT AS rule
    FROM monitor_signals
    WHERE service IS NOT NULL AND metric_name IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), facts AS (
    SELECT received_at::DATE AS day, event_id, received_at > ts + INTERVAL 10 MINUTE AS late FROM metric_samples
    UNION ALL BY NAME SELECT ts::DATE AS day, epoch(decided_at - ts) AS delay FROM checks
    WHERE ml + statistical + rule >= 2
    UNION ALL BY NAME SELECT detected_at::DATE AS day, incident_id FROM incident_tickets
)
SELECT day, count(event_id) AS rows_received, count(event_id) - count(DISTINCT event_id) AS redelivered,
       count(DISTINCT event_id) FILTER (late) AS late_events, count(delay) AS anomalies,
       avg(delay) AS mean_delay_seconds,
       count(incident_id) AS alerts
FROM facts GROUP BY day
