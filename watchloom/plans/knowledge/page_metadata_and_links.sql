WITH current_pages AS (
    SELECT DISTINCT * FROM wiki_pages WHERE crawl_date = (SELECT max(crawl_date) FROM wiki_pages)
), parsed AS (
    SELECT *, list_transform(regexp_extract_all(body, '[A-Za-z0-9-]+'), lambda word: lower(word)) AS words,
           list_transform(regexp_extract_all(body, 'href="([^"]*)"', 1) || regexp_extract_all(body, '\]\(([^)]*)\)', 1),
                          lambda target: split_part(target, '#', 1)) AS targets
    FROM current_pages
), page_links AS (
    SELECT DISTINCT p.page_id, other.page_id AS other_id, other.url AS link
    FROM parsed p, unnest(targets) AS t(target) JOIN current_pages other ON other.url = target
    WHERE other.page_id != p.page_id
), mentions AS (
    SELECT DISTINCT page_id, service FROM parsed, unnest(words) AS w(word) JOIN service_catalog ON service = word
)
SELECT page_id, url, title, author, list_sort(list_distinct(coalesce(labels, []))) AS labels,
       ARRAY(SELECT DISTINCT link FROM page_links l WHERE l.page_id = p.page_id ORDER BY 1) AS links,
       (SELECT count(*) FROM page_links WHERE other_id = p.page_id) AS inbound_links,
       ARRAY(SELECT service FROM mentions m WHERE m.page_id = p.page_id ORDER BY 1) AS services
FROM current_pages p
