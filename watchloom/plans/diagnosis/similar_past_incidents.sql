WITH verdicts AS (
    SELECT * FROM operator_feedback
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC, feedback_id DESC) = 1
), sets AS (
    SELECT incident_id, started_at, list_distinct(list_transform(symptoms, lambda s: lower(s))) AS signs
    FROM incident_tickets
), members AS (
    SELECT incident_id, started_at, len(signs) AS size, unnest(signs) AS sign FROM sets
), matches AS (
    SELECT a.incident_id, b.incident_id AS past_incident_id, b.started_at,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM members a JOIN members b ON a.sign = b.sign AND b.started_at < a.started_at
    GROUP BY a.incident_id, b.incident_id, b.started_at, a.size, b.size
)
SELECT m.incident_id,
       row_number() OVER (PARTITION BY m.incident_id ORDER BY similarity DESC, started_at DESC, past_incident_id)::INT
           AS rank,
       past_incident_id, similarity, if(remediation_effective, action_taken, NULL) AS fix
FROM matches m LEFT JOIN verdicts v ON v.incident_id = past_incident_id
WHERE similarity >= 0.5 QUALIFY rank <= 3
