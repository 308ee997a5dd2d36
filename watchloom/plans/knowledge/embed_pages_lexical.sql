WITH current_pages AS (
    SELECT DISTINCT * FROM wiki_pages WHERE crawl_date = (SELECT max(crawl_date) FROM wiki_pages)
), texts AS (
    SELECT page_id, concat(title, ' ', if(markup = 'html', regexp_replace(body, '<[^>]*>', ' ', 'g'), body)) AS text
    FROM current_pages
), counts AS (
    SELECT page_id, (('0x' || md5(term)[:8])::BIGINT % 768)::INT AS dimension, count(*) AS n
    FROM texts, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS t(term) GROUP BY ALL
)
SELECT page_id, dimension, n / sqrt(sum(n * n) OVER (PARTITION BY page_id)) AS weight FROM counts
