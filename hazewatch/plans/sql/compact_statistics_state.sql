WITH pos AS (SELECT max(snapshot_pos) AS p FROM statistics_snapshot),
m_images AS (
    SELECT snapshot_pos AS seq, 1 AS weight, id, af_id, province_id, city_id, district_id, address, so2_value, so2_aqi, co_value, co_aqi, spm_value, spm_aqi, aqi, confirm_datetime, gm_id, fd_tel, information, remarks FROM statistics_snapshot
    UNION ALL
    SELECT seq, -1 AS weight, unnest(before) FROM statistics_changes WHERE before IS NOT NULL AND seq > (SELECT p FROM pos)
    UNION ALL
    SELECT seq, 1 AS weight, unnest(after) FROM statistics_changes WHERE after IS NOT NULL AND seq > (SELECT p FROM pos)
),
m_latest AS (SELECT * FROM m_images QUALIFY row_number() OVER (PARTITION BY id, af_id ORDER BY seq DESC, weight DESC) = 1)
SELECT id, af_id, CASE WHEN weight = 1 THEN province_id END AS province_id, CASE WHEN weight = 1 THEN city_id END AS city_id, CASE WHEN weight = 1 THEN district_id END AS district_id, CASE WHEN weight = 1 THEN address END AS address, CASE WHEN weight = 1 THEN so2_value END AS so2_value, CASE WHEN weight = 1 THEN so2_aqi END AS so2_aqi, CASE WHEN weight = 1 THEN co_value END AS co_value, CASE WHEN weight = 1 THEN co_aqi END AS co_aqi, CASE WHEN weight = 1 THEN spm_value END AS spm_value, CASE WHEN weight = 1 THEN spm_aqi END AS spm_aqi, CASE WHEN weight = 1 THEN aqi END AS aqi, CASE WHEN weight = 1 THEN confirm_datetime END AS confirm_datetime, CASE WHEN weight = 1 THEN gm_id END AS gm_id, CASE WHEN weight = 1 THEN fd_tel END AS fd_tel, CASE WHEN weight = 1 THEN information END AS information, CASE WHEN weight = 1 THEN remarks END AS remarks,
    weight = -1 AS deleted, seq AS last_seq
FROM m_latest
