WITH verdicts AS (
    SELECT * FROM operator_feedback
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC, feedback_id DESC) = 1
), real_tickets AS (
    SELECT service, started_at, coalesce(ended_at, 'infinity') AS ended_at
    FROM incident_tickets LEFT JOIN verdicts USING (incident_id)
    WHERE is_false_positive IS NOT TRUE
), judged AS (
    SELECT DISTINCT *,
           EXISTS (FROM real_tickets t WHERE t.service = s.service AND s.ts BETWEEN started_at AND ended_at)
               AS anomalous
    FROM monitor_signals s WHERE service IS NOT NULL AND ts IS NOT NULL AND flagged IS NOT NULL
)
SELECT detector, ts::DATE AS day,
       count(*) FILTER (flagged AND anomalous) AS tp, count(*) FILTER (flagged AND NOT anomalous) AS fp,
       count(*) FILTER (NOT flagged AND anomalous) AS fn, count(*) FILTER (NOT flagged AND NOT anomalous) AS tn,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS true_positive_rate,
       fp / nullif(fp + tn, 0) AS false_positive_rate
FROM judged GROUP BY detector, day
