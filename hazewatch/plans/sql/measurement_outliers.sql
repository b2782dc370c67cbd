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
measured AS (
    SELECT id, af_id, province_id, 'so2_value' AS measure, so2_value AS value FROM cur WHERE so2_value IS NOT NULL
    UNION ALL SELECT id, af_id, province_id, 'co_value', co_value FROM cur WHERE co_value IS NOT NULL
    UNION ALL SELECT id, af_id, province_id, 'spm_value', spm_value FROM cur WHERE spm_value IS NOT NULL
    UNION ALL SELECT id, af_id, province_id, 'aqi', aqi FROM cur WHERE aqi IS NOT NULL
),
centred AS (
    SELECT *, median(value) OVER g AS median FROM measured WINDOW g AS (PARTITION BY province_id, measure) QUALIFY count(*) OVER g >= 10
),
spread AS (SELECT *, median(abs(value - median)) OVER (PARTITION BY province_id, measure) AS deviation FROM centred)
SELECT id, af_id, measure, province_id, value, median, deviation FROM spread WHERE abs(value - median) > 5 * deviation
