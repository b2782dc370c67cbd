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
dated AS (SELECT row_number() OVER () AS n, CAST(confirm_datetime AS DATE) AS day, * FROM cur WHERE confirm_datetime IS NOT NULL),
districts AS (SELECT day, district_id FROM dated WHERE district_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT fd_tel) >= 5),
by_district AS (SELECT d.* FROM dated d JOIN districts USING (day, district_id)),
left_1 AS (SELECT * FROM dated WHERE n NOT IN (SELECT n FROM by_district)),
cities AS (SELECT day, city_id FROM left_1 WHERE city_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT fd_tel) >= 5),
by_city AS (SELECT d.* FROM left_1 d JOIN cities USING (day, city_id)),
left_2 AS (SELECT * FROM left_1 WHERE n NOT IN (SELECT n FROM by_city)),
provinces AS (SELECT day, province_id FROM left_2 WHERE province_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT fd_tel) >= 5),
by_province AS (SELECT d.* FROM left_2 d JOIN provinces USING (day, province_id))
SELECT day, 'district' AS area_level, district_id AS area_code, so2_value, co_value, spm_value, aqi FROM by_district
UNION ALL SELECT day, 'city', city_id, so2_value, co_value, spm_value, aqi FROM by_city
UNION ALL SELECT day, 'province', province_id, so2_value, co_value, spm_value, aqi FROM by_province
