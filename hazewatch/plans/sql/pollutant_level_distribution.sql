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
bands_images AS (
    SELECT seq, -1 AS weight, unnest(before) FROM aqi_level_changes WHERE before IS NOT NULL
    UNION ALL
    SELECT seq, 1 AS weight, unnest(after) FROM aqi_level_changes WHERE after IS NOT NULL
),
bands AS (
    SELECT * EXCLUDE (seq, weight) FROM bands_images
    QUALIFY row_number() OVER (PARTITION BY aqi_id ORDER BY seq DESC, weight DESC) = 1 AND weight = 1
),
total AS (SELECT count(*) AS n FROM cur),
hits AS (
    SELECT 'so2' AS pollutant, b.aqi_id FROM cur m JOIN bands b ON m.so2_value >= b.so2_min AND m.so2_value <= b.so2_max
    UNION ALL
    SELECT 'co', b.aqi_id FROM cur m JOIN bands b ON m.co_value >= b.co_min AND m.co_value <= b.co_max
    UNION ALL
    SELECT 'spm', b.aqi_id FROM cur m JOIN bands b ON m.spm_value >= b.spm_min AND m.spm_value <= b.spm_max
)
SELECT pollutant, aqi_id, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100.0 / (SELECT n FROM total) AS value_percentage
FROM hits GROUP BY ALL
