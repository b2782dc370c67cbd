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
days AS (
    SELECT district_id, CAST(confirm_datetime AS DATE) AS day, CAST(trunc(sum(aqi) / count(*)) AS INTEGER) AS mean_aqi, count(*) AS n
    FROM cur WHERE district_id IS NOT NULL AND confirm_datetime IS NOT NULL AND aqi IS NOT NULL
    GROUP BY ALL
),
polluted AS (SELECT * FROM days WHERE mean_aqi > 100),
begun AS (
    SELECT *, CASE WHEN lag(day) OVER w = day - 1 THEN 0 ELSE 1 END AS begins
    FROM polluted WINDOW w AS (PARTITION BY district_id ORDER BY day)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY district_id ORDER BY day) AS episode FROM begun)
SELECT district_id, min(day) AS first_day, max(day) AS last_day, CAST(max(day) - min(day) + 1 AS INTEGER) AS days,
    max(mean_aqi) AS peak_aqi, CAST(sum(n) AS BIGINT) AS measurements
FROM numbered GROUP BY district_id, episode
