WITH current_pages AS (
    SELECT DISTINCT * FROM wiki_pages WHERE crawl_date = (SELECT max(crawl_date) FROM wiki_pages)
), page_terms AS (
    SELECT page_id, lower(term) AS term, count(*) AS tf
    FROM current_pages, unnest(regexp_extract_all(body, '[A-Za-z0-9]+')) AS t(term) GROUP BY ALL
), term_figures AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY page_id) AS length,
           (SELECT count(*) FROM current_pages) AS n, sum(tf) OVER () AS total_length
    FROM page_terms
), asked AS (
    SELECT DISTINCT incident_id, lower(term) AS term
    FROM incident_tickets, unnest(regexp_extract_all(summary, '[A-Za-z0-9]+')) AS t(term)
), candidates AS (
    SELECT incident_id, page_id,
           list_transform(t.embedding, lambda v: coalesce(v::DOUBLE, 'nan')) AS a,
           list_transform(p.embedding, lambda v: coalesce(v::DOUBLE, 'nan')) AS b
    FROM incident_tickets t JOIN service_catalog USING (service) JOIN current_pages p
        ON list_contains(labels, service_group)
), bm25 AS (
    SELECT incident_id, page_id,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length * n / total_length)))
               AS score
    FROM candidates JOIN asked USING (incident_id) JOIN term_figures USING (page_id, term) GROUP BY ALL
), by_keyword AS (
    SELECT incident_id, page_id,
           row_number() OVER (PARTITION BY incident_id ORDER BY round(score, 9) DESC, page_id)::INT AS keyword_rank
    FROM bm25
), by_vector AS (
    SELECT incident_id, page_id,
           row_number() OVER (PARTITION BY incident_id
               ORDER BY round(list_cosine_similarity(a, b), 9) DESC, page_id)::INT AS vector_rank
    FROM candidates
    WHERE len(a) = 32 AND len(list_filter(a, lambda v: isfinite(v))) = 32
      AND len(list_filter(a, lambda v: v != 0)) > 0
      AND len(b) = 32 AND len(list_filter(b, lambda v: isfinite(v))) = 32
      AND len(list_filter(b, lambda v: v != 0)) > 0
), fused AS (
    SELECT *, coalesce(1 / (60 + keyword_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS score
    FROM by_keyword FULL JOIN by_vector USING (incident_id, page_id)
)
SELECT incident_id, row_number() OVER (PARTITION BY incident_id ORDER BY round(score, 9) DESC, page_id)::INT AS rank,
       page_id, keyword_rank, vector_rank, score
FROM fused QUALIFY rank <= 5
