SELECT service, path, count(*) AS requests, max(latency_ms) AS max_latency_ms
FROM (SELECT DISTINCT * FROM app_logs)
WHERE ts IS NOT NULL AND service IS NOT NULL AND message IS NOT NULL
  AND level IN ('INFO', 'WARN', 'ERROR') AND isfinite(latency_ms) AND latency_ms > 2000 AND status != 200
GROUP BY ALL
