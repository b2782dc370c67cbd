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
cur AS (SELECT id, af_id, province_id, city_id, district_id, address, so2_value, so2_aqi, co_value, co_aqi, spm_value, spm_aqi, aqi, confirm_datetime, gm_id, fd_tel, information, remarks, seq AS last_seq FROM m_latest WHERE weight = 1)
SELECT province_id, CAST(confirm_datetime AS DATE) AS day, count(*) AS rows,
    CAST(sum(so2_value) AS BIGINT) AS so2_sum, count(so2_value) AS so2_n,
    CAST(sum(co_value) AS BIGINT) AS co_sum, count(co_value) AS co_n,
    CAST(sum(spm_value) AS BIGINT) AS spm_sum, count(spm_value) AS spm_n,
    CAST(sum(aqi) AS BIGINT) AS aqi_sum, count(aqi) AS aqi_n
FROM cur WHERE confirm_datetime IS NOT NULL GROUP BY ALL
