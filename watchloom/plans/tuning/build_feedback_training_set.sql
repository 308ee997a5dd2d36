WITH checks AS (
    SELECT service, metric_name, ts, max(received_at) AS decided_at,
           bool_or(family = 'ml' AND flagged IS TRUE)::INT AS ml,
           bool_or(family = 'statistical' AND flagged IS TRUE)::INT AS statistical,
           bool_or(family = 'rule' AND flagged IS TRUE)::INT AS rule
    FROM monitor_signals
    WHERE service IS NOT NULL AND metric_name IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), verdicts AS (
    SELECT * FROM operator_feedback
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC, feedback_id DESC) = 1
), points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
)
SELECT incident_id, c.metric_name, c.ts, c.service, if(is_false_positive, 'FP', 'TP') AS label,
       ml + statistical + rule AS votes, count(value) AS points, avg(value) AS mean_value, max(value) AS max_value
FROM incident_tickets t
JOIN verdicts USING (incident_id)
JOIN checks c ON c.service = t.service AND c.ts BETWEEN started_at AND coalesce(ended_at, 'infinity')
LEFT JOIN points p ON p.service = c.service AND p.metric_name = c.metric_name
    AND p.ts BETWEEN c.ts - INTERVAL 30 MINUTE AND c.ts
WHERE is_false_positive IS NOT NULL AND ml + statistical + rule >= 2
GROUP BY ALL
