WITH checks AS (
    SELECT service, metric_name, ts, max(received_at) AS decided_at,
           bool_or(family = 'ml' AND flagged IS TRUE)::INT AS ml,
           bool_or(family = 'statistical' AND flagged IS TRUE)::INT AS statistical,
           bool_or(family = 'rule' AND flagged IS TRUE)::INT AS rule
    FROM monitor_signals
    WHERE service IS NOT NULL AND metric_name IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), first_signals AS (
    SELECT service, metric_name, ts, value,
           if(isfinite(value) AND isfinite(baseline) AND baseline != 0, abs(value - baseline) / abs(baseline), 0)
               AS deviation
    FROM monitor_signals QUALIFY row_number() OVER (PARTITION BY service, metric_name, ts ORDER BY signal_id) = 1
)
SELECT service, metric_name, ts AS timestamp, value, (40 * ml + 35 * statistical + 25 * rule) / 100 AS confidence,
       CASE WHEN deviation >= 2 THEN 'critical' WHEN deviation >= 1 THEN 'high' WHEN deviation >= 0.5 THEN 'medium'
            ELSE 'low' END AS severity,
       list_where(['ml', 'rule', 'statistical'], [ml = 1, rule = 1, statistical = 1]) AS methods_triggered,
       {'ml': 40 * ml / 100, 'stat': 35 * statistical / 100, 'rule': 25 * rule / 100} AS score_components
FROM checks JOIN first_signals USING (service, metric_name, ts)
WHERE ml + statistical + rule >= 2
