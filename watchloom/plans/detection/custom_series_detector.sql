WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
), distances AS (
    SELECT *, abs(value - median(value) OVER (PARTITION BY service, metric_name)) AS distance FROM points
)
SELECT event_id, service, metric_name, ts, value,
       0.6745 * distance / nullif(median(distance) OVER (PARTITION BY service, metric_name), 0) AS score,
       (round(score, 9) > 3.5) IS TRUE AS flagged, if(flagged, 'modified z-score above 3.5', '') AS reason
FROM distances
