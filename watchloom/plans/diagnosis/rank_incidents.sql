WITH verdicts AS (
    SELECT * FROM operator_feedback
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC, feedback_id DESC) = 1
), weighed AS (
    SELECT detected_at::DATE AS day, incident_id, severity,
           count(*) OVER peers AS frequency, count(*) FILTER (is_false_positive) OVER peers AS false_alarms
    FROM incident_tickets LEFT JOIN verdicts USING (incident_id)
    WINDOW peers AS (PARTITION BY service, incident_type)
)
SELECT day,
       row_number() OVER (
           PARTITION BY day
           ORDER BY list_position(['critical', 'high', 'medium', 'low'], severity) NULLS LAST, frequency DESC,
           false_alarms, incident_id
       )::INT AS rank,
       incident_id, severity, frequency, false_alarms
FROM weighed QUALIFY rank <= 50
