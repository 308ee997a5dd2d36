WITH RECURSIVE spans AS (
    SELECT * FROM app_logs WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY log_id) = 1
), placed AS (
    SELECT trace_id, span_id, [span_id] AS lineage, parent_span_id IS NOT NULL AS orphaned
    FROM spans s WHERE NOT EXISTS (FROM spans p WHERE p.trace_id = s.trace_id AND p.span_id = s.parent_span_id)
    UNION ALL
    SELECT s.trace_id, s.span_id, lineage || [s.span_id], orphaned
    FROM placed p JOIN spans s ON s.trace_id = p.trace_id AND s.parent_span_id = p.span_id
), sizes AS (
    SELECT trace_id, ancestor AS span_id, count(*) - 1 AS descendants FROM placed, unnest(lineage) AS a(ancestor)
    GROUP BY ALL
)
SELECT trace_id, span_id, lineage[1] AS top_span_id, (len(lineage) - 1)::INT AS depth, descendants, orphaned
FROM placed JOIN sizes USING (trace_id, span_id)
