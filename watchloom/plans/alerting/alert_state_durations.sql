WITH clock AS (
    SELECT greatest((SELECT max(ts) FROM alert_actions), (SELECT max(detected_at) FROM incident_tickets)) AS now
), steps AS (
    SELECT incident_id, detected_at AS ts, NULL::BIGINT AS action_id, 'open' AS state FROM incident_tickets
    UNION
    SELECT incident_id, ts, action_id, if(action_type = 'reopened', 'open', action_type)
    FROM alert_actions JOIN incident_tickets USING (incident_id)
    WHERE ts >= detected_at AND action_type IN ('acknowledged', 'resolved', 'reopened')
), spells AS (
    SELECT *, epoch(coalesce(lead(ts) OVER (PARTITION BY incident_id ORDER BY ts, action_id NULLS FIRST), now) - ts)
           AS lasted
    FROM steps, clock
)
SELECT incident_id, last(state ORDER BY ts, action_id NULLS FIRST) AS state,
       sum(if(state = 'open', lasted, 0)) AS open_seconds,
       sum(if(state = 'acknowledged', lasted, 0)) AS acknowledged_seconds,
       sum(if(state = 'resolved', lasted, 0)) AS resolved_seconds
FROM spells GROUP BY incident_id
