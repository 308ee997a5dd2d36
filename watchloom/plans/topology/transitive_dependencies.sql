WITH RECURSIVE calls AS (
    SELECT DISTINCT service AS caller, callee FROM service_catalog, unnest(callees) AS c(callee)
    WHERE callee IS NOT NULL
), paths (service, dependency, hops) USING KEY (service, dependency) AS (
    SELECT caller, callee, 1 FROM calls
    UNION ALL
    SELECT DISTINCT p.service, callee, p.hops + 1 FROM paths p JOIN calls ON caller = p.dependency
    WHERE NOT EXISTS (FROM recurring.paths known WHERE known.service = p.service AND known.dependency = callee)
)
SELECT *, EXISTS (FROM paths back WHERE back.service = p.dependency AND back.dependency = p.service) AS circular
FROM paths p WHERE service != dependency
