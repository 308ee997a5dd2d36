WITH histories AS (
    SELECT e.idempotency_key, e.channel, priority, queued_at, count(attempt_id) AS attempts,
           last(outcome ORDER BY attempted_at, attempt_id) AS last_outcome, max(attempted_at) AS last_at,
           bool_or(outcome = 'delivered') AS delivered, bool_or(outcome = 'rejected') AS rejected
    FROM (SELECT DISTINCT * FROM outbox_entries) e
    LEFT JOIN (SELECT DISTINCT * FROM delivery_attempts) a USING (idempotency_key)
    GROUP BY ALL
), decided AS (
    SELECT *, if(attempts = 0, queued_at, last_at + to_seconds(30 * 2 ** (least(attempts, 5) - 1))) AS due,
           CASE WHEN delivered THEN 'done' WHEN rejected OR attempts >= 5 THEN 'dead_letter'
                WHEN attempts = 0 THEN 'send'
                WHEN due <= (SELECT max(queued_at) FROM outbox_entries)
                  OR due <= (SELECT max(attempted_at) FROM delivery_attempts) THEN 'retry'
                ELSE 'wait' END AS decision
    FROM histories
)
SELECT idempotency_key, channel, priority, attempts, last_outcome, decision,
       if(decision IN ('done', 'dead_letter'), NULL, due) AS next_attempt_at,
       if(decision = 'dead_letter', if(rejected, 'rejected', 'exhausted'), NULL) AS dead_reason
FROM decided
