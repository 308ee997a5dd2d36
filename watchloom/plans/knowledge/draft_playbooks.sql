WITH verdicts AS (
    SELECT * FROM operator_feedback
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC, feedback_id DESC) = 1
), remedies AS (
    SELECT incident_type, reason AS cause, action_taken AS remedy, count(remediation_effective) AS tried,
           count(*) FILTER (remediation_effective) AS worked,
           avg(epoch(ended_at - started_at)) FILTER (remediation_effective AND ended_at >= started_at)
               AS mean_recovery_seconds
    FROM incident_tickets JOIN verdicts USING (incident_id)
    WHERE NOT is_false_positive AND incident_type IS NOT NULL AND action_taken IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY incident_type
                          ORDER BY (worked + 1) / (tried + 2) DESC, remedy, cause NULLS FIRST)::INT AS step
FROM remedies WHERE worked > 0 QUALIFY step <= 5
