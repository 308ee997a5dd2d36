WITH measures AS (
    SELECT service, is_anomaly, unnest(['cpu', 'memory']) AS metric_name, unnest([cpu, memory]) AS value
    FROM (SELECT DISTINCT * FROM apm_samples WHERE service IS NOT NULL)
), trials AS (
    SELECT service, metric_name, threshold::INT AS threshold,
           avg((value > threshold)::INT) FILTER (NOT is_anomaly) AS false_positive_rate,
           avg((value > threshold)::INT) FILTER (is_anomaly) AS true_positive_rate
    FROM measures, range(50, 101, 5) AS candidates(threshold) WHERE isfinite(value) GROUP BY ALL
)
SELECT * FROM trials WHERE false_positive_rate < 0.05 OR (threshold = 100 AND false_positive_rate IS NOT NULL)
QUALIFY threshold = min(threshold) OVER (PARTITION BY service, metric_name)
