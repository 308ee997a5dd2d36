WITH versions (version, threshold, minutes) AS (
    VALUES ('current', 85, 10), ('proposed', 90, 5)
), marked AS (
    SELECT *, (value > threshold AND lag(value) OVER in_order > threshold
               AND ts <= lag(ts) OVER in_order + INTERVAL 5 MINUTE) IS NOT TRUE AS opens
    FROM (SELECT DISTINCT * FROM metric_samples), versions
    WHERE metric_name = 'cpu' AND ts IS NOT NULL AND service IS NOT NULL AND isfinite(value)
    WINDOW in_order AS (PARTITION BY version, service ORDER BY ts, event_id)
), real_tickets AS (
    SELECT incident_id, service, started_at, coalesce(ended_at, 'infinity') AS ended_at FROM incident_tickets t
    WHERE (SELECT is_false_positive FROM operator_feedback f WHERE f.incident_id = t.incident_id
           ORDER BY submitted_at DESC, feedback_id DESC LIMIT 1) IS NOT TRUE
), points AS (
    SELECT version, service, ts, ts >= max(ts) FILTER (opens) OVER in_order + to_minutes(minutes) AS hit,
           EXISTS (FROM real_tickets t WHERE t.service = m.service AND ts BETWEEN started_at AND ended_at) AS covered
    FROM marked m WINDOW in_order AS (PARTITION BY version, service ORDER BY ts, event_id)
), by_point AS (
    SELECT version, service, count(*) FILTER (hit) AS hits, count(*) FILTER (hit AND NOT covered) AS false_hits,
           avg(hit::INT) FILTER (NOT covered) AS false_positive_rate
    FROM points GROUP BY ALL
), delays AS (
    SELECT version, service, incident_id, min(epoch_us(ts) - epoch_us(started_at)) FILTER (hit) / 1e6 AS delay
    FROM points JOIN real_tickets USING (service) WHERE ts BETWEEN started_at AND ended_at GROUP BY ALL
)
SELECT p.*, count(incident_id) AS incidents, count(delay) AS caught, avg(delay) AS mttd_seconds
FROM by_point p LEFT JOIN delays USING (version, service) GROUP BY ALL
