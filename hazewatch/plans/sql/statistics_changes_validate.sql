WITH flags AS (
    SELECT seq,
        bool_or(op IS NULL OR op NOT IN ('c', 'u', 'd', 'r')) AS bad_op,
        bool_or((op IN ('c', 'r', 'u') AND after IS NULL) OR (op IN ('u', 'd') AND before IS NULL)) AS missing_image,
        bool_or((before IS NOT NULL AND (before.id IS NULL OR before.af_id IS NULL))
             OR (after IS NOT NULL AND (after.id IS NULL OR after.af_id IS NULL))) AS null_key,
        count(DISTINCT (op, ts_ms, source, before, after, ingested_at)) AS variants
    FROM statistics_changes GROUP BY seq
)
SELECT seq, CASE WHEN bad_op THEN 'bad_op' WHEN missing_image THEN 'missing_image'
                 WHEN null_key THEN 'null_key' WHEN variants > 1 THEN 'conflict' END AS reason
FROM flags WHERE bad_op OR missing_image OR null_key OR variants > 1
