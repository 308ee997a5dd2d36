WITH current_pages AS (
    SELECT DISTINCT * FROM wiki_pages WHERE crawl_date = (SELECT max(crawl_date) FROM wiki_pages)
), pairs AS (
    SELECT incident_id, page_id, url,
           round(list_cosine_similarity(t.embedding::DOUBLE[], p.embedding::DOUBLE[]), 9) AS similarity
    FROM incident_tickets t JOIN service_catalog USING (service) JOIN current_pages p
        ON list_contains(labels, service_group)
    WHERE len(t.embedding) = 32 AND len(list_filter(t.embedding, lambda v: isfinite(v))) = 32
      AND len(list_filter(t.embedding, lambda v: v != 0)) > 0
      AND len(p.embedding) = 32 AND len(list_filter(p.embedding, lambda v: isfinite(v))) = 32
      AND len(list_filter(p.embedding, lambda v: v != 0)) > 0
)
SELECT incident_id, row_number() OVER (PARTITION BY incident_id ORDER BY similarity DESC, page_id)::INT AS rank,
       page_id, url, similarity
FROM pairs QUALIFY rank <= 5
