WITH pos_old AS (SELECT max(snapshot_pos) AS p FROM statistics_snapshot),
m_images_old AS (
    SELECT snapshot_pos AS seq, 1 AS weight, id, af_id, province_id, city_id, district_id, address, so2_value, so2_aqi, co_value, co_aqi, spm_value, spm_aqi, aqi, confirm_datetime, gm_id, fd_tel, information, remarks FROM statistics_snapshot
    UNION ALL
    SELECT seq, -1 AS weight, unnest(before) FROM statistics_changes
    WHERE before IS NOT NULL AND seq > (SELECT p FROM pos_old) AND seq <= (SELECT quantile_disc(seq, 0.5) FROM statistics_changes)
    UNION ALL
    SELECT seq, 1 AS weight, unnest(after) FROM statistics_changes
    WHERE after IS NOT NULL AND seq > (SELECT p FROM pos_old) AND seq <= (SELECT quantile_disc(seq, 0.5) FROM statistics_changes)
),
m_latest_old AS (
    SELECT * FROM m_images_old
    QUALIFY row_number() OVER (PARTITION BY id, af_id ORDER BY seq DESC, weight DESC) = 1
),
cur_old AS (SELECT id, af_id, province_id, city_id, district_id, address, so2_value, so2_aqi, co_value, co_aqi, spm_value, spm_aqi, aqi, confirm_datetime, gm_id, fd_tel, information, remarks, seq AS last_seq FROM m_latest_old WHERE weight = 1),
pos_new AS (SELECT max(snapshot_pos) AS p FROM statistics_snapshot),
m_images_new AS (
    SELECT snapshot_pos AS seq, 1 AS weight, id, af_id, province_id, city_id, district_id, address, so2_value, so2_aqi, co_value, co_aqi, spm_value, spm_aqi, aqi, confirm_datetime, gm_id, fd_tel, information, remarks FROM statistics_snapshot
    UNION ALL
    SELECT seq, -1 AS weight, unnest(before) FROM statistics_changes
    WHERE before IS NOT NULL AND seq > (SELECT p FROM pos_new)
    UNION ALL
    SELECT seq, 1 AS weight, unnest(after) FROM statistics_changes
    WHERE after IS NOT NULL AND seq > (SELECT p FROM pos_new)
),
m_latest_new AS (
    SELECT * FROM m_images_new
    QUALIFY row_number() OVER (PARTITION BY id, af_id ORDER BY seq DESC, weight DESC) = 1
),
cur_new AS (SELECT id, af_id, province_id, city_id, district_id, address, so2_value, so2_aqi, co_value, co_aqi, spm_value, spm_aqi, aqi, confirm_datetime, gm_id, fd_tel, information, remarks, seq AS last_seq FROM m_latest_new WHERE weight = 1),
o AS (SELECT province_id, CAST(sum(so2_value) // NULLIF(count(so2_value), 0) AS DOUBLE) AS avg_so2_value, CAST(sum(co_value) // NULLIF(count(co_value), 0) AS DOUBLE) AS avg_co_value,
    CAST(sum(spm_value) // NULLIF(count(spm_value), 0) AS DOUBLE) AS avg_spm_value, CAST(sum(aqi) // NULLIF(count(aqi), 0) AS DOUBLE) AS avg_aqi
FROM cur_old WHERE CAST(confirm_datetime AS DATE) BETWEEN DATE '2026-03-31' - 7 AND DATE '2026-03-31' GROUP BY province_id),
n AS (SELECT province_id, CAST(sum(so2_value) // NULLIF(count(so2_value), 0) AS DOUBLE) AS avg_so2_value, CAST(sum(co_value) // NULLIF(count(co_value), 0) AS DOUBLE) AS avg_co_value,
    CAST(sum(spm_value) // NULLIF(count(spm_value), 0) AS DOUBLE) AS avg_spm_value, CAST(sum(aqi) // NULLIF(count(aqi), 0) AS DOUBLE) AS avg_aqi
FROM cur_new WHERE CAST(confirm_datetime AS DATE) BETWEEN DATE '2026-03-31' - 7 AND DATE '2026-03-31' GROUP BY province_id)
SELECT CASE WHEN n.province_id IS NOT NULL OR o.province_id IS NULL THEN n.province_id ELSE o.province_id END AS province_id,
    CASE WHEN n.avg_so2_value IS NOT NULL OR n.avg_co_value IS NOT NULL OR n.avg_spm_value IS NOT NULL OR n.avg_aqi IS NOT NULL OR n.in_new THEN 'upsert' ELSE 'delete' END AS action,
    n.avg_so2_value, n.avg_co_value, n.avg_spm_value, n.avg_aqi
FROM (SELECT *, TRUE AS in_new FROM n) n FULL OUTER JOIN (SELECT *, TRUE AS in_old FROM o) o ON n.province_id IS NOT DISTINCT FROM o.province_id
WHERE n.in_new IS NULL
   OR o.in_old IS NULL
   OR n.avg_so2_value IS DISTINCT FROM o.avg_so2_value OR n.avg_co_value IS DISTINCT FROM o.avg_co_value
   OR n.avg_spm_value IS DISTINCT FROM o.avg_spm_value OR n.avg_aqi IS DISTINCT FROM o.avg_aqi
