WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
), history AS (
    SELECT *, count(*) OVER earlier AS predecessors, avg(value) OVER earlier AS baseline,
           if(min(value) OVER earlier < max(value) OVER earlier, stddev_samp(value) OVER earlier, NULL) AS spread
    FROM points
    WINDOW earlier AS (PARTITION BY service, metric_name ORDER BY ts, event_id
        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT event_id, service, metric_name, ts, value, baseline, value / baseline AS ratio
FROM history WHERE predecessors >= 10 AND baseline > 0 AND round(ratio, 9) > 2
