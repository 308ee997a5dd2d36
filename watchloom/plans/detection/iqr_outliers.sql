WITH points AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE ts IS NOT NULL AND service IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
), quartiles AS (
    SELECT service, metric_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM points
    GROUP BY ALL
)
SELECT event_id, service, metric_name, ts, value, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM points JOIN quartiles USING (service, metric_name)
WHERE lower_fence - value > 1e-9 OR value - upper_fence > 1e-9
