WITH logs AS (
    SELECT 'statistics' AS table_name, seq, ts_ms, ingested_at FROM statistics_changes
    UNION ALL SELECT 'aqi', seq, ts_ms, ingested_at FROM aqi_level_changes
    UNION ALL SELECT 'districts', seq, ts_ms, ingested_at FROM district_changes
    UNION ALL SELECT 'grid_manager_area', seq, ts_ms, ingested_at FROM grid_area_changes
),
objs AS (
    SELECT msg_timestamp, TRY_CAST(msg_value AS JSON) AS j FROM feedback_feed
    WHERE msg_value IS NOT NULL AND coalesce(json_type(TRY_CAST(msg_value AS JSON)) = 'OBJECT', FALSE)
),
valid AS (
    SELECT j->'source'->>'file' AS file, j->'source'->>'pos' AS pos, j->'source'->>'row' AS row_no,
        CAST(j->'source'->>'ts_ms' AS BIGINT) AS ts_ms, msg_timestamp
    FROM objs
    WHERE (j->>'op') IN ('r', 'c', 'u', 'd') AND (j->'source'->>'db') = 'aq_ops' AND (j->'source'->>'table') = 'aqi_feedback'
        AND (j->'source'->>'ts_ms') IS NOT NULL
),
arrivals AS (
    SELECT table_name, min(ts_ms) AS ts_ms, min(ingested_at) AS arrived FROM logs GROUP BY table_name, seq
    UNION ALL
    SELECT 'aqi_feedback', min(ts_ms), min(msg_timestamp) FROM valid GROUP BY file, pos, row_no
),
lags AS (
    SELECT table_name, epoch_ms(ts_ms - ts_ms % 3600000) AT TIME ZONE 'UTC' AS hour, CAST(trunc((epoch_us(arrived) - ts_ms * 1000) / 1000) AS BIGINT) AS lag
    FROM arrivals WHERE ts_ms IS NOT NULL AND arrived IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, hour ORDER BY lag) AS place, count(*) OVER (PARTITION BY table_name, hour) AS n FROM lags
)
SELECT table_name, hour, count(*) AS changes,
    max(lag) FILTER (WHERE place = (n + 1) // 2) AS p50_ms,
    max(lag) FILTER (WHERE place = (95 * n + 99) // 100) AS p95_ms,
    max(lag) AS max_ms
FROM ranked GROUP BY table_name, hour
