WITH crawls AS (
    SELECT crawl_date, lag(crawl_date) OVER (ORDER BY crawl_date) AS previous_date
    FROM (SELECT DISTINCT crawl_date FROM wiki_pages) QUALIFY previous_date IS NOT NULL
), earlier AS (
    SELECT DISTINCT crawls.crawl_date, page_id, revision, title, body FROM crawls JOIN wiki_pages p
           ON p.crawl_date = previous_date
), later AS (
    SELECT DISTINCT crawl_date, page_id, revision, title, body FROM crawls JOIN wiki_pages USING (crawl_date)
)
SELECT crawl_date, page_id,
       CASE WHEN earlier.revision IS NULL THEN 'new' WHEN later.revision IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       earlier.revision AS old_revision, later.revision AS new_revision
FROM earlier FULL JOIN later USING (crawl_date, page_id)
WHERE earlier.title IS DISTINCT FROM later.title OR earlier.body IS DISTINCT FROM later.body
