WITH pos AS (SELECT max(snapshot_pos) AS p FROM statistics_snapshot),
m_images AS (
    SELECT snapshot_pos AS seq, 1 AS weight, id, af_id, province_id, city_id, district_id, address, so2_value, so2_aqi, co_value, co_aqi, spm_value, spm_aqi, aqi, confirm_datetime, gm_id, fd_tel, information, remarks FROM statistics_snapshot
    UNION ALL
    SELECT seq, -1 AS weight, unnest(before) FROM statistics_changes
    WHERE before IS NOT NULL AND seq > (SELECT p FROM pos)
    UNION ALL
    SELECT seq, 1 AS weight, unnest(after) FROM statistics_changes
    WHERE after IS NOT NULL AND seq > (SELECT p FROM pos)
),
m_latest AS (
    SELECT * FROM m_images
    QUALIFY row_number() OVER (PARTITION BY id, af_id ORDER BY seq DESC, weight DESC) = 1
),
cur AS (SELECT id, af_id, province_id, city_id, district_id, address, so2_value, so2_aqi, co_value, co_aqi, spm_value, spm_aqi, aqi, confirm_datetime, gm_id, fd_tel, information, remarks, seq AS last_seq FROM m_latest WHERE weight = 1),
msgs AS (
    SELECT * FROM feedback_feed
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY msg_timestamp) = 1
),
objs AS (
    SELECT msg_partition, msg_offset, msg_key, msg_value, TRY_CAST(msg_value AS JSON) AS j
    FROM msgs WHERE msg_value IS NOT NULL AND coalesce(json_type(TRY_CAST(msg_value AS JSON)) = 'OBJECT', FALSE)
),
valid AS (
    SELECT *, (j->>'op') AS op,
        CAST(regexp_extract(j->'source'->>'file', '(\d+)$', 1) AS BIGINT) AS file_no,
        CAST(j->'source'->>'pos' AS BIGINT) AS pos,
        CAST(j->'source'->>'row' AS INTEGER) AS row_no
    FROM objs
    WHERE (j->>'op') IN ('r', 'c', 'u', 'd') AND (j->'source'->>'db') = 'aq_ops' AND (j->'source'->>'table') = 'aqi_feedback'
),
r_images AS (
    SELECT msg_partition, msg_offset, op, file_no, pos, row_no, 'before' AS image, -1 AS weight,
        CAST((j->'before'->>'af_id') AS BIGINT) AS af_id,
        CAST((j->'before'->>'tel_id') AS VARCHAR) AS tel_id,
        CAST((j->'before'->>'province_id') AS VARCHAR) AS province_id,
        CAST((j->'before'->>'city_id') AS VARCHAR) AS city_id,
        CAST((j->'before'->>'district_id') AS VARCHAR) AS district_id,
        CAST((j->'before'->>'address') AS VARCHAR) AS address,
        CAST((j->'before'->>'information') AS VARCHAR) AS information,
        CAST((j->'before'->>'estimated_grade') AS INTEGER) AS estimated_grade,
        DATE '1970-01-01' + CAST((j->'before'->>'af_date') AS INTEGER) AS af_date,
        printf('%02d:%02d:%02d', CAST((j->'before'->>'af_time') AS BIGINT) // 1000000 // 3600, (CAST((j->'before'->>'af_time') AS BIGINT) // 1000000 % 3600) // 60, CAST((j->'before'->>'af_time') AS BIGINT) // 1000000 % 60) AS af_time,
        CAST((j->'before'->>'gm_id') AS VARCHAR) AS gm_id,
        DATE '1970-01-01' + CAST((j->'before'->>'assign_date') AS INTEGER) AS assign_date,
        printf('%02d:%02d:%02d', CAST((j->'before'->>'assign_time') AS BIGINT) // 1000000 // 3600, (CAST((j->'before'->>'assign_time') AS BIGINT) // 1000000 % 3600) // 60, CAST((j->'before'->>'assign_time') AS BIGINT) // 1000000 % 60) AS assign_time,
        CAST((j->'before'->>'state') AS INTEGER) AS state,
        (CAST(regexp_replace((j->'before'->>'confirm_datetime'), '[Zz]$', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS confirm_datetime,
        CAST((j->'before'->>'remarks') AS VARCHAR) AS remarks
    FROM valid WHERE json_type((j->'before')) = 'OBJECT'
    UNION ALL
    SELECT msg_partition, msg_offset, op, file_no, pos, row_no, 'after' AS image, 1 AS weight,
        CAST((j->'after'->>'af_id') AS BIGINT) AS af_id,
        CAST((j->'after'->>'tel_id') AS VARCHAR) AS tel_id,
        CAST((j->'after'->>'province_id') AS VARCHAR) AS province_id,
        CAST((j->'after'->>'city_id') AS VARCHAR) AS city_id,
        CAST((j->'after'->>'district_id') AS VARCHAR) AS district_id,
        CAST((j->'after'->>'address') AS VARCHAR) AS address,
        CAST((j->'after'->>'information') AS VARCHAR) AS information,
        CAST((j->'after'->>'estimated_grade') AS INTEGER) AS estimated_grade,
        DATE '1970-01-01' + CAST((j->'after'->>'af_date') AS INTEGER) AS af_date,
        printf('%02d:%02d:%02d', CAST((j->'after'->>'af_time') AS BIGINT) // 1000000 // 3600, (CAST((j->'after'->>'af_time') AS BIGINT) // 1000000 % 3600) // 60, CAST((j->'after'->>'af_time') AS BIGINT) // 1000000 % 60) AS af_time,
        CAST((j->'after'->>'gm_id') AS VARCHAR) AS gm_id,
        DATE '1970-01-01' + CAST((j->'after'->>'assign_date') AS INTEGER) AS assign_date,
        printf('%02d:%02d:%02d', CAST((j->'after'->>'assign_time') AS BIGINT) // 1000000 // 3600, (CAST((j->'after'->>'assign_time') AS BIGINT) // 1000000 % 3600) // 60, CAST((j->'after'->>'assign_time') AS BIGINT) // 1000000 % 60) AS assign_time,
        CAST((j->'after'->>'state') AS INTEGER) AS state,
        (CAST(regexp_replace((j->'after'->>'confirm_datetime'), '[Zz]$', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Shanghai' AS confirm_datetime,
        CAST((j->'after'->>'remarks') AS VARCHAR) AS remarks
    FROM valid WHERE json_type((j->'after')) = 'OBJECT'
),
r_latest AS (
    SELECT * FROM r_images
    QUALIFY row_number() OVER (PARTITION BY af_id ORDER BY file_no DESC, pos DESC, row_no DESC, weight DESC) = 1
),
reports AS (SELECT af_id, tel_id, province_id, city_id, district_id, address, information, estimated_grade, af_date, af_time, gm_id, assign_date, assign_time, state, confirm_datetime, remarks, file_no AS last_file_no, pos AS last_pos FROM r_latest WHERE weight = 1),
bands_images AS (
    SELECT seq, -1 AS weight, unnest(before) FROM aqi_level_changes WHERE before IS NOT NULL
    UNION ALL
    SELECT seq, 1 AS weight, unnest(after) FROM aqi_level_changes WHERE after IS NOT NULL
),
bands AS (
    SELECT * EXCLUDE (seq, weight) FROM bands_images
    QUALIFY row_number() OVER (PARTITION BY aqi_id ORDER BY seq DESC, weight DESC) = 1 AND weight = 1
),
taken AS (SELECT m.id, m.af_id, m.aqi, r.estimated_grade FROM cur m JOIN reports r ON m.af_id = r.af_id),
totals AS (SELECT estimated_grade, count(*) AS total FROM taken GROUP BY ALL),
counts AS (
    SELECT t.estimated_grade, b.aqi_id, count(*) AS measurements
    FROM taken t LEFT JOIN bands b ON t.aqi >= b.aqi_min AND t.aqi <= b.aqi_max
    GROUP BY ALL
)
SELECT c.estimated_grade, c.aqi_id, c.measurements, CAST(c.measurements AS DOUBLE) * 100.0 / t.total AS grade_percentage
FROM counts c JOIN totals t ON c.estimated_grade IS NOT DISTINCT FROM t.estimated_grade
