WITH draws AS (
    SELECT DISTINCT sample_id, trace_id, coalesce(trace_id, sample_id::VARCHAR) AS draw_key,
           ('0x' || md5('split:' || draw_key)[:8])::BIGINT / 2 ** 32 AS split_draw,
           ('0x' || md5('arm:' || draw_key)[:8])::BIGINT / 2 ** 32 AS arm_draw
    FROM apm_samples
)
SELECT sample_id, trace_id,
       CASE WHEN split_draw <= 0.8 THEN 'train' WHEN split_draw <= 0.9 THEN 'validation' ELSE 'test' END AS split,
       if(arm_draw <= 0.1, 'canary', 'stable') AS arm
FROM draws
