WITH lines AS (
    SELECT DISTINCT * FROM app_logs WHERE ts IS NOT NULL AND service IS NOT NULL
)
SELECT service, ts::DATE AS day, count(*) AS requests, count(*) FILTER (status < 500) AS good,
       good / requests AS attainment,
       good * 1000 >= requests * 999 AS met, (requests - good) * 1000 / requests AS budget_used
FROM lines WHERE status IS NOT NULL GROUP BY ROLLUP (service, day) HAVING requests > 0
