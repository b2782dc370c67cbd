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
per AS (
    SELECT province_id, district_id, count(*) AS measurements, CAST(sum(aqi) // NULLIF(count(aqi), 0) AS DOUBLE) AS avg_aqi
    FROM cur GROUP BY ALL HAVING count(aqi) > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY province_id ORDER BY avg_aqi DESC, district_id ASC NULLS FIRST) AS rank
    FROM per
)
SELECT province_id, CAST(rank AS INTEGER) AS rank, district_id, measurements, avg_aqi FROM ranked WHERE rank <= 10
