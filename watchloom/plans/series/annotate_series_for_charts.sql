WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
), quarters AS (
    SELECT service, metric_name, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_start, avg(value) AS value
    FROM points GROUP BY ALL
)
SELECT q.*, earlier.value AS previous_day_value,
       EXISTS (FROM incident_tickets t
               WHERE t.service = q.service AND t.started_at < q.bucket_start + INTERVAL 15 MINUTE
                 AND coalesce(t.ended_at, 'infinity') >= q.bucket_start) AS in_incident
FROM quarters q
LEFT JOIN quarters earlier
  ON earlier.service = q.service AND earlier.metric_name = q.metric_name
 AND earlier.bucket_start = q.bucket_start - INTERVAL 24 HOUR
