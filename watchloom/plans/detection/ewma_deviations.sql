-- After 150 steps a point's weight is below 1e-23, so the fold need not go back further.
WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
), history AS (
    SELECT *, count(*) OVER earlier AS predecessors, avg(value) OVER earlier AS baseline,
           if(min(value) OVER earlier < max(value) OVER earlier, stddev_samp(value) OVER earlier, NULL) AS spread
    FROM points
    WINDOW earlier AS (PARTITION BY service, metric_name ORDER BY ts, event_id
        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
), smoothed AS (
    SELECT *, list_reduce(list(value) OVER earlier, lambda average, next: 0.3 * next + 0.7 * average) AS expected
    FROM history
    WINDOW earlier AS (PARTITION BY service, metric_name ORDER BY ts, event_id
        ROWS BETWEEN 150 PRECEDING AND 1 PRECEDING)
)
SELECT event_id, service, metric_name, ts, value, expected, (value - expected) / spread AS score
FROM smoothed WHERE predecessors >= 10 AND round(abs(score), 9) > 3
