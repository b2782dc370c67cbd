WITH pos AS (SELECT max(snapshot_pos) AS p FROM statistics_snapshot),
sdate AS (
    SELECT CAST(to_timestamp((arg_min(ts_ms, seq) + 28800000) / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS d
    FROM statistics_changes WHERE seq > (SELECT p FROM pos)
),
m_images AS (
    SELECT snapshot_pos AS seq, 1 AS weight, (SELECT d FROM sdate) AS arrived, id, af_id, province_id, city_id, district_id, address, so2_value, so2_aqi, co_value, co_aqi, spm_value, spm_aqi, aqi, confirm_datetime, gm_id, fd_tel, information, remarks FROM statistics_snapshot
    UNION ALL
    SELECT seq, -1 AS weight, CAST(to_timestamp((ts_ms + 28800000) / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS arrived, unnest(before) FROM statistics_changes
    WHERE before IS NOT NULL AND seq > (SELECT p FROM pos)
    UNION ALL
    SELECT seq, 1 AS weight, CAST(to_timestamp((ts_ms + 28800000) / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS arrived, unnest(after) FROM statistics_changes
    WHERE after IS NOT NULL AND seq > (SELECT p FROM pos)
),
m_latest AS (
    SELECT * FROM m_images
    QUALIFY row_number() OVER (PARTITION BY id, af_id ORDER BY seq DESC, weight DESC) = 1
)
SELECT province_id, CAST(sum(so2_value) // NULLIF(count(so2_value), 0) AS DOUBLE) AS avg_so2_value, CAST(sum(co_value) // NULLIF(count(co_value), 0) AS DOUBLE) AS avg_co_value,
    CAST(sum(spm_value) // NULLIF(count(spm_value), 0) AS DOUBLE) AS avg_spm_value, CAST(sum(aqi) // NULLIF(count(aqi), 0) AS DOUBLE) AS avg_aqi
FROM m_latest
WHERE weight = 1 AND CAST(confirm_datetime AS DATE) BETWEEN arrived - 7 AND arrived
GROUP BY province_id
