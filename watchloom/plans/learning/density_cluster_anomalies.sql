WITH RECURSIVE anomalies AS (
    SELECT DISTINCT sample_id, service, cpu, memory FROM apm_samples
    WHERE service IS NOT NULL AND isfinite(cpu) AND isfinite(memory) AND (cpu > 90 OR memory > 85)
), neighbours AS (
    SELECT a.sample_id, b.sample_id AS other FROM anomalies a JOIN anomalies b USING (service)
    WHERE round((a.cpu - b.cpu) ** 2 + (a.memory - b.memory) ** 2, 9) <= 36
), cores AS (
    SELECT sample_id FROM neighbours GROUP BY ALL HAVING count(*) >= 4
), reached AS (
    SELECT sample_id, sample_id AS origin FROM cores
    UNION
    SELECT other, origin FROM reached JOIN cores USING (sample_id) JOIN neighbours USING (sample_id)
)
SELECT sample_id, service,
       CASE WHEN sample_id IN (FROM cores) THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(origin) AS cluster_id
FROM anomalies LEFT JOIN reached USING (sample_id) GROUP BY sample_id, service
