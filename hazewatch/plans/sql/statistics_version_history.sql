WITH pos AS (SELECT max(snapshot_pos) AS p FROM statistics_snapshot),
records AS (SELECT DISTINCT ON (seq) seq, ts_ms, before, after FROM statistics_changes),
images AS (
    SELECT seq, ts_ms, 0 AS present, unnest(before) FROM records WHERE before IS NOT NULL
    UNION ALL
    SELECT seq, ts_ms, 1 AS present, unnest(after) FROM records WHERE after IS NOT NULL
),
first_changes AS (SELECT id, af_id, min(seq) AS first_seq FROM images GROUP BY id, af_id),
before_log AS (
    SELECT i.* EXCLUDE (seq, ts_ms, present) FROM images i
    JOIN first_changes f ON i.id IS NOT DISTINCT FROM f.id AND i.af_id IS NOT DISTINCT FROM f.af_id AND i.seq = f.first_seq
    WHERE i.present = 0 AND f.first_seq <= (SELECT p FROM pos)
    UNION ALL
    SELECT s.* FROM (SELECT DISTINCT ON (id, af_id) id, af_id, province_id, city_id, district_id, address, so2_value, so2_aqi, co_value, co_aqi, spm_value, spm_aqi, aqi, confirm_datetime, gm_id, fd_tel, information, remarks FROM statistics_snapshot) s
    LEFT JOIN first_changes f ON s.id = f.id AND s.af_id = f.af_id
    WHERE f.first_seq IS NULL OR f.first_seq > (SELECT p FROM pos)
),
steps AS (
    SELECT * FROM images QUALIFY row_number() OVER (PARTITION BY id, af_id, seq ORDER BY present DESC) = 1
    UNION ALL
    SELECT NULL, NULL, 1, * FROM before_log
),
followed AS (
    SELECT *, lead(seq) OVER key AS to_seq, lead(ts_ms) OVER key AS to_ms FROM steps
    WINDOW key AS (PARTITION BY id, af_id ORDER BY seq NULLS FIRST)
)
SELECT id, af_id, province_id, city_id, district_id, address, so2_value, so2_aqi, co_value, co_aqi, spm_value, spm_aqi, aqi, confirm_datetime, gm_id, fd_tel, information, remarks,
    seq AS from_seq, epoch_ms(ts_ms) AS valid_from, to_seq, epoch_ms(to_ms) AS valid_to
FROM followed WHERE present = 1
