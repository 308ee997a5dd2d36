WITH RECURSIVE calls AS (
    SELECT DISTINCT service AS caller, callee FROM service_catalog, unnest(callees) AS c(callee)
    WHERE callee IS NOT NULL
), links AS (
    SELECT t.incident_id, first(p.incident_id ORDER BY p.started_at DESC, p.incident_id) AS parent_id
    FROM incident_tickets t
    JOIN calls ON caller = t.service AND callee != caller
    JOIN incident_tickets p
      ON p.service = callee AND p.started_at < t.started_at AND p.started_at >= t.started_at - INTERVAL 10 MINUTE
    GROUP BY ALL
), chains AS (
    SELECT incident_id, NULL::VARCHAR AS parent_id, incident_id AS root_id, 0 AS depth
    FROM incident_tickets ANTI JOIN links USING (incident_id)
    UNION ALL
    SELECT links.incident_id, links.parent_id, root_id, depth + 1 FROM chains JOIN links
           ON links.parent_id = chains.incident_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS chain_size FROM chains
