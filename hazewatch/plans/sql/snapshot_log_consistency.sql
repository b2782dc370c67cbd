WITH pos AS (SELECT max(snapshot_pos) AS p FROM statistics_snapshot),
images AS (
    SELECT seq, -1 AS weight, unnest(before) FROM statistics_changes WHERE before IS NOT NULL AND seq <= (SELECT p FROM pos)
    UNION ALL
    SELECT seq, 1 AS weight, unnest(after) FROM statistics_changes WHERE after IS NOT NULL AND seq <= (SELECT p FROM pos)
),
decided AS (SELECT * FROM images QUALIFY row_number() OVER (PARTITION BY id, af_id ORDER BY seq DESC, weight DESC) = 1),
snap AS (SELECT DISTINCT id, af_id, province_id, city_id, district_id, address, so2_value, so2_aqi, co_value, co_aqi, spm_value, spm_aqi, aqi, confirm_datetime, gm_id, fd_tel, information, remarks FROM statistics_snapshot),
checked AS (
    SELECT d.id, d.af_id,
        CASE WHEN d.weight = 1 THEN EXISTS (
                SELECT 1 FROM snap s WHERE s.id = d.id AND s.af_id = d.af_id
                AND s.province_id IS NOT DISTINCT FROM d.province_id AND s.city_id IS NOT DISTINCT FROM d.city_id AND s.district_id IS NOT DISTINCT FROM d.district_id AND s.address IS NOT DISTINCT FROM d.address AND s.so2_value IS NOT DISTINCT FROM d.so2_value AND s.so2_aqi IS NOT DISTINCT FROM d.so2_aqi AND s.co_value IS NOT DISTINCT FROM d.co_value AND s.co_aqi IS NOT DISTINCT FROM d.co_aqi AND s.spm_value IS NOT DISTINCT FROM d.spm_value AND s.spm_aqi IS NOT DISTINCT FROM d.spm_aqi AND s.aqi IS NOT DISTINCT FROM d.aqi AND s.confirm_datetime IS NOT DISTINCT FROM d.confirm_datetime AND s.gm_id IS NOT DISTINCT FROM d.gm_id AND s.fd_tel IS NOT DISTINCT FROM d.fd_tel AND s.information IS NOT DISTINCT FROM d.information AND s.remarks IS NOT DISTINCT FROM d.remarks)
             ELSE NOT EXISTS (SELECT 1 FROM snap s WHERE s.id = d.id AND s.af_id = d.af_id) END AS consistent
    FROM decided d
)
SELECT (SELECT p FROM pos) AS snapshot_pos, (SELECT min(seq) FROM statistics_changes) AS log_start_seq,
    (SELECT min(seq) FROM statistics_changes) > (SELECT p FROM pos) AS gap,
    count(*) AS checked_keys, count(*) FILTER (WHERE NOT consistent) AS mismatched_keys
FROM checked
