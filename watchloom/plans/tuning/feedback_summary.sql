WITH verdicts AS (
    SELECT * FROM operator_feedback
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC, feedback_id DESC) = 1
), tickets AS (
    SELECT coalesce(incident_type, 'unknown') AS incident_type, verdicts.*
    FROM incident_tickets LEFT JOIN verdicts USING (incident_id)
)
SELECT incident_type, count(*) AS incidents, count(feedback_id) AS reviewed,
       count(*) FILTER (NOT is_false_positive) AS true_alarms, count(*) FILTER (is_false_positive) AS false_alarms,
       avg(root_cause_correct::INT) AS root_cause_accuracy, avg(remediation_effective::INT) AS remedy_success,
       (SELECT reason FROM tickets same
           WHERE same.incident_type = t.incident_type AND is_false_positive AND reason IS NOT NULL
        GROUP BY reason ORDER BY count(*) DESC, reason LIMIT 1) AS top_false_reason
FROM tickets t GROUP BY incident_type
