WITH entries AS (
    SELECT DISTINCT idempotency_key, channel, queued_at FROM outbox_entries
), tries AS (
    SELECT idempotency_key, e.channel, queued_at, outcome, greatest(attempted_at, queued_at) AS ts,
           outcome IS NOT DISTINCT FROM 'delivered' AS succeeded,
           row_number() OVER (PARTITION BY idempotency_key ORDER BY attempted_at, attempt_id) AS number
    FROM (SELECT DISTINCT * FROM delivery_attempts) JOIN entries e USING (idempotency_key)
), events AS (
    SELECT *, number = min(number) FILTER (outcome IN ('delivered', 'rejected') OR number = 5)
                       OVER (PARTITION BY idempotency_key) AS leaves
    FROM tries
    UNION ALL BY NAME SELECT channel, queued_at AS ts FROM entries
), buckets AS (
    SELECT channel, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start,
           count(*) FILTER (number IS NULL) AS queued, count(number) AS attempts,
           count(*) FILTER (NOT succeeded) AS failures, count(*) FILTER (leaves AND succeeded) AS delivered,
           count(*) FILTER (leaves AND NOT succeeded) AS dead_letters,
           count(*) FILTER (leaves AND succeeded AND ts < queued_at + INTERVAL 5 SECOND) AS on_time
    FROM events GROUP BY ALL
)
SELECT *, sum(queued - delivered - dead_letters) OVER (PARTITION BY channel ORDER BY bucket_start)::BIGINT AS backlog,
       dead_letters > 0 OR backlog > 100 AS alarm
FROM buckets
