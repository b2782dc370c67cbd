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
dates AS (
    SELECT DISTINCT CAST(confirm_datetime AS DATE) + CAST(k AS INTEGER) AS as_of FROM cur, range(0, 8) r(k) WHERE confirm_datetime IS NOT NULL
)
SELECT CAST(d.as_of AS DATE) AS as_of, province_id,
    CAST(sum(so2_value) // nullif(count(so2_value), 0) AS DOUBLE) AS avg_so2_value,
    CAST(sum(co_value) // nullif(count(co_value), 0) AS DOUBLE) AS avg_co_value,
    CAST(sum(spm_value) // nullif(count(spm_value), 0) AS DOUBLE) AS avg_spm_value,
    CAST(sum(aqi) // nullif(count(aqi), 0) AS DOUBLE) AS avg_aqi,
    count(*) AS measurements
FROM dates d JOIN cur ON CAST(confirm_datetime AS DATE) BETWEEN d.as_of - 7 AND d.as_of
GROUP BY d.as_of, province_id
