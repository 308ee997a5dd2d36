WITH RECURSIVE calls AS (
    SELECT DISTINCT service AS caller, callee FROM service_catalog, unnest(callees) AS c(callee)
    WHERE callee IS NOT NULL
), steps AS (
    SELECT 'downstream' AS direction, caller AS here, callee AS there FROM calls
    UNION ALL SELECT 'upstream', callee, caller FROM calls
), reached AS (
    SELECT here AS service, direction, there AS here, 1 AS hops FROM steps
    UNION
    SELECT service, direction, there, hops + 1 FROM reached JOIN steps USING (direction, here) WHERE hops < 3
)
SELECT incident_id, direction, here AS affected_service, min(hops) AS hops
FROM incident_tickets JOIN reached USING (service) WHERE here != service GROUP BY ALL
