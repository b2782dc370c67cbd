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
meas AS (SELECT * FROM cur),
totals AS (SELECT count(*) AS total FROM meas ),
counts AS (
    SELECT b.aqi_id, b.chinese_explain, count(*) AS aqi_count
    FROM meas m JOIN bands b ON m.aqi >= b.aqi_min AND m.aqi <= b.aqi_max
    GROUP BY ALL
)
SELECT c.aqi_id, c.chinese_explain, c.aqi_count, CAST(c.aqi_count AS DOUBLE) * 100.0 / t.total AS aqi_percentage
FROM counts c JOIN totals t ON TRUE
