WITH checks AS (
    SELECT service, metric_name, ts, max(received_at) AS decided_at,
           bool_or(family = 'ml' AND flagged IS TRUE)::INT AS ml,
           bool_or(family = 'statistical' AND flagged IS TRUE)::INT AS statistical,
           bool_or(family = 'rule' AND flagged IS TRUE)::INT AS rule
    FROM monitor_signals
    WHERE service IS NOT NULL AND metric_name IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), verdicts AS (
    SELECT * FROM operator_feedback
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC, feedback_id DESC) = 1
), real_tickets AS (
    SELECT service, started_at, coalesce(ended_at, 'infinity') AS ended_at
    FROM incident_tickets LEFT JOIN verdicts USING (incident_id)
    WHERE is_false_positive IS NOT TRUE
), judged AS (
    SELECT *,
           EXISTS (FROM real_tickets t WHERE t.service = s.service AND s.ts BETWEEN started_at AND ended_at)
               AS anomalous
    FROM checks s
), weights AS (
    SELECT a::INT AS ml_weight, b::INT AS statistical_weight, (100 - a - b)::INT AS rule_weight
    FROM range(5, 100, 5) AS x(a), range(5, 100, 5) AS y(b) WHERE a + b < 100
), trials AS (
    SELECT weights.*, anomalous,
           ml + statistical + rule >= 2
               OR ml * ml_weight + statistical * statistical_weight + rule * rule_weight > 70 AS flagged
    FROM weights LEFT JOIN judged ON true
)
SELECT ml_weight, statistical_weight, rule_weight,
       count(*) FILTER (flagged AND anomalous) AS tp, count(*) FILTER (flagged AND NOT anomalous) AS fp,
       count(*) FILTER (NOT flagged AND anomalous) AS fn, if(tp > 0, 2 * tp / (2 * tp + fp + fn), 0) AS f1,
       row_number() OVER (ORDER BY f1 DESC, abs(ml_weight - 40) + abs(statistical_weight - 35) + abs(rule_weight - 25),
                                   ml_weight DESC, statistical_weight DESC)::INT AS rank
FROM trials GROUP BY ml_weight, statistical_weight, rule_weight
