WITH msgs AS (
    SELECT * FROM feedback_feed
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY msg_timestamp) = 1
)
SELECT msg_partition, msg_offset, msg_key, msg_value, (TRY_CAST(msg_value AS JSON)->>'op') AS op
FROM msgs
WHERE msg_value IS NOT NULL AND coalesce(json_type(TRY_CAST(msg_value AS JSON)) = 'OBJECT', FALSE)
  AND (TRY_CAST(msg_value AS JSON)->'source'->>'db') = 'aq_ops' AND (TRY_CAST(msg_value AS JSON)->'source'->>'table') = 'aqi_feedback'
