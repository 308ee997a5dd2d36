WITH current_pages AS (
    SELECT DISTINCT * FROM wiki_pages WHERE crawl_date = (SELECT max(crawl_date) FROM wiki_pages)
), edges (src_kind, src, relation, dst_kind, dst) AS (
    SELECT 'service', service, 'calls', 'service', unnest(callees) FROM service_catalog
    UNION SELECT 'service', service, 'owned_by', 'team', team FROM service_catalog
    UNION SELECT 'service', service, 'owned_by', 'person', unnest(on_call).engineer FROM service_catalog
    UNION SELECT 'service', service, 'related_to_incident', 'incident', incident_id FROM incident_tickets
    UNION SELECT 'service', trim(unnest(split(regexp_extract(body, 'Applicable Services:([^<\r\n]*)', 1), ','))),
                 'has_runbook', 'page', url
          FROM current_pages WHERE space = 'runbooks'
    UNION SELECT 'issue', label, 'documented_in', 'page', url FROM current_pages, unnest(labels) AS l(label)
          WHERE space IN ('runbooks', 'postmortems') AND label IN (SELECT incident_type FROM incident_tickets)
)
SELECT src_kind || ':' || src AS src, relation, dst_kind || ':' || dst AS dst
FROM edges WHERE edges.src != '' AND edges.dst != ''
