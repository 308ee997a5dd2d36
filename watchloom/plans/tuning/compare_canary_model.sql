WITH verdicts AS (
    SELECT * FROM operator_feedback
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC, feedback_id DESC) = 1
), real_tickets AS (
    SELECT service, started_at, coalesce(ended_at, 'infinity') AS ended_at
    FROM incident_tickets LEFT JOIN verdicts USING (incident_id)
    WHERE is_false_positive IS NOT TRUE
), flags AS (
    SELECT service, metric_name, ts, detector, bool_or(flagged) AS flagged FROM monitor_signals
    WHERE service IS NOT NULL AND metric_name IS NOT NULL AND ts IS NOT NULL AND flagged IS NOT NULL
      AND detector IN ('endpoint_v1', 'endpoint_v2')
    GROUP BY ALL
), judged AS (
    SELECT *,
           EXISTS (FROM real_tickets t WHERE t.service = s.service AND s.ts BETWEEN started_at AND ended_at)
               AS anomalous
    FROM flags s QUALIFY count(*) OVER (PARTITION BY service, metric_name, ts) = 2
), counts AS (
    SELECT detector,
           count(*) FILTER (flagged AND anomalous) AS tp, count(*) FILTER (flagged AND NOT anomalous) AS fp,
           count(*) FILTER (NOT flagged AND anomalous) AS fn, count(*) FILTER (NOT flagged AND NOT anomalous) AS tn
    FROM (VALUES ('endpoint_v1'), ('endpoint_v2')) AS compared(detector) LEFT JOIN judged USING (detector) GROUP BY ALL
)
SELECT counts.*,
       if(a.tp + a.fp + a.fn + a.tn > 0 AND b.fp <= a.fp AND b.tp >= a.tp, 'promote', 'rollback') AS decision
FROM counts, counts a, counts b WHERE a.detector = 'endpoint_v1' AND b.detector = 'endpoint_v2'
