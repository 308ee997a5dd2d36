SELECT log_id, user_id, ts,
       count(*) OVER (PARTITION BY user_id ORDER BY ts RANGE INTERVAL 10 MINUTE PRECEDING) AS attempts
FROM (SELECT DISTINCT * FROM app_logs)
WHERE user_id IS NOT NULL AND status IN (401, 403) AND received_at <= ts + INTERVAL 10 MINUTE
QUALIFY attempts > 5
