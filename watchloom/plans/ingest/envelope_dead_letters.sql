WITH texts AS (
    SELECT *, if(payload_encoding = 'base64', try(decode(from_base64(payload))), payload) AS text FROM stream_records
), objects AS (
    SELECT *, if(try(json_type(text)) = 'OBJECT', text, NULL)::JSON AS j FROM texts
), envelopes AS (
    SELECT sequence_no, stream_name, payload, j,
           nullif(if(json_type(j, 'event_id') = 'VARCHAR', j ->> 'event_id', NULL), '') AS event_id,
           if((j ->> 'service') IS NULL, 'service_name', 'service') AS service_field,
           nullif(if(json_type(j, service_field) = 'VARCHAR', j ->> service_field, NULL), '') AS service,
           if(regexp_matches(j ->> 'timestamp', '^\d{4}-\d\d-\d\dT\d\d:\d\d'),
              try_cast(j ->> 'timestamp' AS TIMESTAMPTZ), NULL) AS instant,
           if((j ->> 'type') IN ('log', 'metric', 'apm'), j ->> 'type', NULL) AS type,
           if(json_type(j, 'metric_name') = 'VARCHAR', j ->> 'metric_name', NULL) AS metric_name,
           if(regexp_full_match(j ->> 'value', '[-+.0-9eE]+'), try_cast(j ->> 'value' AS DOUBLE), NULL) AS value,
           if(json_type(j, 'unit') = 'VARCHAR', j ->> 'unit', NULL) AS unit
    FROM objects
)
SELECT sequence_no, stream_name,
       if(j IS NULL, ['unreadable'], list_filter([
           if(event_id IS NULL, 'event_id', NULL),
           if(type = 'log' AND coalesce(lower(j ->> 'level'), '') NOT IN ('info', 'warn', 'error', 'critical'),
               'level', NULL),
           if(type != 'log' AND metric_name IS NULL, 'metric_name', NULL),
           if(service IS NULL, 'service', NULL),
           if(instant IS NULL, 'timestamp', NULL),
           if(type IS NULL, 'type', NULL),
           if(type != 'log' AND value IS NULL, 'value', NULL)
       ], lambda reason: reason IS NOT NULL)) AS reasons,
       payload
FROM envelopes
WHERE len(reasons) > 0
