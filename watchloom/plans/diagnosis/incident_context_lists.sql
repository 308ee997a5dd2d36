-- The columns of incident_context_payload that are not free text.
WITH calls AS (
    SELECT DISTINCT service AS caller, callee FROM service_catalog, unnest(callees) AS c(callee)
    WHERE callee IS NOT NULL
), changes AS (
    SELECT DISTINCT * FROM context_events WHERE kind IN ('deploy', 'config')
), lists AS (
    SELECT incident_id, service,
           ARRAY(SELECT DISTINCT metric_name FROM monitor_signals s
               WHERE s.service = t.service AND flagged AND metric_name IS NOT NULL
                 AND ts BETWEEN t.started_at - INTERVAL 5 MINUTE AND t.started_at + INTERVAL 5 MINUTE ORDER BY 1)
                     AS flagged_metrics,
           ARRAY(SELECT DISTINCT status FROM app_logs l WHERE l.service = t.service AND status >= 400
                 AND ts BETWEEN t.started_at - INTERVAL 5 MINUTE AND t.started_at + INTERVAL 5 MINUTE ORDER BY 1)
                     AS error_codes,
           ARRAY(SELECT caller FROM calls WHERE callee = t.service ORDER BY 1) AS callers,
           ARRAY(SELECT callee FROM calls WHERE caller = t.service ORDER BY 1) AS callees,
           ARRAY(SELECT context_id FROM changes c WHERE c.service = t.service
                 AND starts_at BETWEEN t.started_at - INTERVAL 1 HOUR AND t.started_at ORDER BY 1) AS change_ids
    FROM incident_tickets t
)
SELECT * EXCLUDE (service), list_sort(list_distinct([service] || flagged_metrics || error_codes::VARCHAR[])) AS keywords
FROM lists
