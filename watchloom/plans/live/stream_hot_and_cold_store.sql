WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
), aged AS (
    SELECT *, ts > max(ts) OVER () - INTERVAL 24 HOUR AS hot FROM points
)
SELECT service, metric_name, 'metrics:' || service || ':' || metric_name AS hot_key, count(*) AS cold_points,
       count(*) FILTER (hot) AS hot_points, max(ts) FILTER (hot) AS latest_ts,
       last(value ORDER BY ts, event_id) FILTER (hot) AS latest_value
FROM aged GROUP BY ALL
