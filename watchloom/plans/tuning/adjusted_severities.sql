-- The columns of triage_incidents_by_feedback that need no model.
WITH peer_reviews AS (
    SELECT t.incident_id, severity_adjustment AS adjustment
    FROM incident_tickets t JOIN incident_tickets peer USING (service, incident_type)
    JOIN operator_feedback f ON f.incident_id = peer.incident_id
    WHERE peer.incident_id != t.incident_id AND submitted_at < t.detected_at
    QUALIFY row_number() OVER (PARTITION BY t.incident_id, peer.incident_id
                               ORDER BY submitted_at DESC, feedback_id DESC) = 1
), counted AS (
    SELECT incident_id, severity, count(*) FILTER (adjustment IN ('none', 'up', 'down')) AS reviews,
           count(*) FILTER (adjustment = 'up') AS ups, count(*) FILTER (adjustment = 'down') AS downs
    FROM incident_tickets LEFT JOIN peer_reviews USING (incident_id) GROUP BY ALL
), steps (lower, higher) AS (
    VALUES ('low', 'medium'), ('medium', 'high'), ('high', 'critical')
)
SELECT *, coalesce((SELECT higher FROM steps WHERE lower = severity AND ups > reviews / 2),
                   (SELECT lower FROM steps WHERE higher = severity AND downs > reviews / 2),
                   severity) AS adjusted_severity
FROM counted
