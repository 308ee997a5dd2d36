WITH runbooks AS (
    SELECT DISTINCT * FROM wiki_pages
    WHERE space = 'runbooks' AND crawl_date = (SELECT max(crawl_date) FROM wiki_pages)
), labelled AS (
    SELECT url, author, unnest(labels) AS label FROM runbooks
)
SELECT service, team,
       ARRAY(SELECT DISTINCT url FROM labelled WHERE label = service ORDER BY 1) AS runbooks,
       ARRAY(SELECT DISTINCT author FROM labelled WHERE label = service AND author IS NOT NULL ORDER BY 1) AS experts,
       ARRAY(SELECT DISTINCT url FROM labelled
             WHERE list_contains(callees, label) AND url NOT IN (SELECT url FROM labelled WHERE label = service)
             ORDER BY 1) AS dependency_runbooks,
       (SELECT count(*) FROM incident_tickets t
        WHERE t.service = c.service
          AND started_at > (SELECT max(started_at) - INTERVAL 24 HOUR FROM incident_tickets)) AS recent_incidents
FROM service_catalog c
