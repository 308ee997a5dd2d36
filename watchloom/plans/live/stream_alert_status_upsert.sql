SELECT incident_id, last(if(action_type = 'reopened', 'open', action_type) ORDER BY ts, action_id) AS state,
       max(ts) AS updated_at, last(actor ORDER BY ts, action_id) AS updated_by,
       min(ts) FILTER (action_type = 'acknowledged') AS first_acknowledged_at, count(DISTINCT action_id) AS actions
FROM alert_actions WHERE action_type IN ('acknowledged', 'resolved', 'reopened') GROUP BY ALL
