WITH RECURSIVE entries AS (
    SELECT service, generate_subscripts(callees, 1) AS place, unnest(callees) AS callee FROM service_catalog
), visits AS (
    SELECT DISTINCT sample_id, service, [service] AS visited, [0::BIGINT] AS trail
    FROM apm_samples WHERE service IS NOT NULL AND parent_span_id IS NULL
    UNION ALL
    SELECT sample_id, callee, visited || [callee], trail || [place]
    FROM visits JOIN entries USING (service) WHERE NOT list_contains(visited, callee)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY trail) AS span_no FROM visits
)
SELECT span.sample_id, span.span_no, parent.span_no AS parent_span_no, span.service, (len(span.trail) - 1)::INT AS depth
FROM numbered span LEFT JOIN numbered parent ON parent.sample_id = span.sample_id AND parent.trail = span.trail[:-2]
