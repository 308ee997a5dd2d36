WITH runbooks AS (
    SELECT DISTINCT * FROM wiki_pages
    WHERE space = 'runbooks' AND crawl_date = (SELECT max(crawl_date) FROM wiki_pages)
)
SELECT incident_id, team,
       (SELECT shift.engineer FROM service_catalog c, unnest(on_call) AS s(shift)
        WHERE c.service = t.service AND shift.engineer IS NOT NULL
          AND shift.starts_at <= t.detected_at AND t.detected_at < coalesce(shift.ends_at, 'infinity')
        ORDER BY shift.starts_at DESC, shift.engineer LIMIT 1) AS engineer,
       (SELECT url FROM runbooks WHERE list_contains(labels, t.service)
        ORDER BY list_contains(labels, t.incident_type) IS TRUE DESC, updated_at DESC, page_id LIMIT 1) AS runbook_url,
       (SELECT reason FROM operator_feedback JOIN incident_tickets past USING (incident_id)
        WHERE past.service = t.service AND past.incident_type = t.incident_type
          AND reason IS NOT NULL AND NOT is_false_positive AND submitted_at < t.detected_at
        ORDER BY submitted_at DESC, feedback_id DESC LIMIT 1) AS last_known_cause
FROM incident_tickets t LEFT JOIN (SELECT service, team FROM service_catalog) USING (service)
