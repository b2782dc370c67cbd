WITH msgs AS (
    SELECT * FROM feedback_feed
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY msg_timestamp) = 1
),
p AS (
    SELECT msg_partition, msg_offset, msg_value,
        coalesce(json_type(TRY_CAST(msg_value AS JSON)) = 'OBJECT', FALSE) AS is_object,
        TRY_CAST(msg_value AS JSON) AS j
    FROM msgs WHERE msg_value IS NOT NULL
),
r AS (
    SELECT msg_partition, msg_offset, msg_value,
        CASE WHEN NOT is_object THEN 'malformed'
             WHEN (j->>'op') IS NULL THEN 'no_op'
             WHEN (j->>'op') NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
             WHEN ((j->>'op') IN ('c', 'r', 'u') AND coalesce(json_type((j->'after')), 'NULL') <> 'OBJECT')
               OR ((j->>'op') IN ('u', 'd') AND coalesce(json_type((j->'before')), 'NULL') <> 'OBJECT') THEN 'missing_image'
        END AS reason
    FROM p
)
SELECT msg_partition, msg_offset, reason, msg_value FROM r WHERE reason IS NOT NULL
