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
dated AS (
    SELECT province_id, district_id, CAST(confirm_datetime AS DATE) AS day FROM cur WHERE district_id IS NOT NULL AND confirm_datetime IS NOT NULL
),
periods AS (
    SELECT *, 'day' AS period, day AS first_day FROM dated
    UNION ALL SELECT *, 'week', CAST(date_trunc('week', day) AS DATE) FROM dated
    UNION ALL SELECT *, 'month', CAST(date_trunc('month', day) AS DATE) FROM dated
    UNION ALL SELECT *, 'year', CAST(date_trunc('year', day) AS DATE) FROM dated
    UNION ALL SELECT *, 'range', DATE '2026-03-05' FROM dated WHERE day BETWEEN DATE '2026-03-05' AND DATE '2026-03-19'
)
SELECT province_id, period, first_day, count(DISTINCT district_id) AS districts FROM periods GROUP BY province_id, period, first_day
