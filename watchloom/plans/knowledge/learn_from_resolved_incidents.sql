WITH current_pages AS (
    SELECT DISTINCT * FROM wiki_pages WHERE crawl_date = (SELECT max(crawl_date) FROM wiki_pages)
), verdicts AS (
    SELECT * FROM operator_feedback
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC, feedback_id DESC) = 1
), resolved AS (
    SELECT incident_id FROM alert_actions WHERE action_type IN ('resolved', 'reopened')
    GROUP BY ALL HAVING last(action_type ORDER BY ts, action_id) = 'resolved'
)
SELECT 'page:' || page_id AS entry_id, title, NULL AS service, NULL AS cause, NULL AS fix FROM current_pages
UNION ALL
SELECT 'incident:' || incident_id, summary, service, reason, action_taken
FROM incident_tickets JOIN resolved USING (incident_id) JOIN verdicts USING (incident_id)
WHERE NOT is_false_positive AND remediation_effective AND action_taken IS NOT NULL
