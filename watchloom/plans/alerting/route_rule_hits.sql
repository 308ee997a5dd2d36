WITH marked AS (
    SELECT *, (lag(value) OVER in_order > 85 AND ts <= lag(ts) OVER in_order + INTERVAL 5 MINUTE) IS NOT TRUE AS opens
    FROM (SELECT DISTINCT * FROM metric_samples)
    WHERE metric_name = 'cpu' AND ts IS NOT NULL AND service IS NOT NULL AND isfinite(value)
    WINDOW in_order AS (PARTITION BY service ORDER BY ts, event_id)
), runs AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY service ORDER BY ts, event_id) AS run FROM marked WHERE value > 85
), hits AS (
    SELECT 'high_cpu' AS rule_name, service, ts FROM runs
    QUALIFY ts >= min(ts) OVER (PARTITION BY service, run) + INTERVAL 10 MINUTE
    UNION ALL
    SELECT 'failed_access', service, ts FROM (SELECT DISTINCT * FROM app_logs)
    WHERE status IN (401, 403) AND ts IS NOT NULL AND service IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY service ORDER BY ts RANGE INTERVAL 10 MINUTE PRECEDING) > 5
), openings AS (
    SELECT *, if(ts <= lag(ts) OVER in_order + INTERVAL 5 MINUTE, NULL, ts) AS opens
    FROM hits WINDOW in_order AS (PARTITION BY rule_name, service ORDER BY ts)
), alerts AS (
    SELECT rule_name, service, started_at, count(*) AS hits
    FROM (SELECT *, max(opens) OVER (PARTITION BY rule_name, service ORDER BY ts) AS started_at FROM openings)
    GROUP BY ALL
), routed AS (
    SELECT * FROM alerts, (VALUES ('slack', '#alerts'), ('jira', 'ticket')) AS defaults(channel, target)
    UNION
    SELECT a.*, channel, target
    FROM alerts a JOIN (SELECT service, unnest(routes, recursive := true) FROM service_catalog) USING (service)
    WHERE channel IS NOT NULL AND target IS NOT NULL
      AND coalesce(severity, 'high') = 'high' AND coalesce(incident_type, rule_name) = rule_name
      AND (business_hours IS NULL OR business_hours = (isodow(started_at) <= 5 AND hour(started_at) BETWEEN 9 AND 16))
)
SELECT rule_name, service, started_at, channel, target, hits,
       (SELECT shift.engineer FROM service_catalog c, unnest(on_call) AS s(shift)
        WHERE c.service = r.service AND shift.engineer IS NOT NULL
          AND shift.starts_at <= r.started_at AND r.started_at < coalesce(shift.ends_at, 'infinity')
        ORDER BY shift.starts_at DESC, shift.engineer LIMIT 1) AS engineer,
       (SELECT min(url) FROM wiki_pages WHERE space = 'runbooks' AND list_contains(labels, r.service)
          AND crawl_date = (SELECT max(crawl_date) FROM wiki_pages)) AS runbook_url,
       coalesce((SELECT max(kind) FROM context_events c WHERE c.service = r.service AND kind IN ('deploy', 'config')
                   AND starts_at BETWEEN r.started_at - INTERVAL 1 HOUR AND r.started_at),
                (SELECT max('errors') FROM app_logs l
                 WHERE l.service = r.service AND upper(trim(level)) IN ('ERROR', 'CRITICAL')
                   AND ts BETWEEN r.started_at - INTERVAL 5 MINUTE AND r.started_at + INTERVAL 5 MINUTE),
                'unknown') AS cause
FROM routed r
