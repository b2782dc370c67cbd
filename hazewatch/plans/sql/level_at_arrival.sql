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
band_images AS (
    SELECT DISTINCT seq, op, 0 AS present, before.aqi_id AS aqi_id, before.aqi_min AS lo, before.aqi_max AS hi FROM aqi_level_changes WHERE before IS NOT NULL
    UNION ALL
    SELECT DISTINCT seq, op, 1 AS present, after.aqi_id, after.aqi_min, after.aqi_max FROM aqi_level_changes WHERE after IS NOT NULL
),
band_steps AS (
    SELECT * FROM band_images QUALIFY row_number() OVER (PARTITION BY aqi_id, seq ORDER BY present DESC) = 1
    UNION ALL
    SELECT -1, op, 1, aqi_id, lo, hi FROM (SELECT * FROM band_images QUALIFY row_number() OVER (PARTITION BY aqi_id ORDER BY seq, present) = 1)
    WHERE present = 0 OR op = 'r'
),
band_versions AS (
    SELECT *, lead(seq, 1, 9223372036854775807) OVER (PARTITION BY aqi_id ORDER BY seq) AS until FROM band_steps
),
standing AS (SELECT aqi_id, lo, hi, seq AS since, until FROM band_versions WHERE present = 1),
measured AS (SELECT DISTINCT aqi FROM cur WHERE aqi IS NOT NULL),
edited AS (
    SELECT m.aqi, e.seq FROM measured m CROSS JOIN (SELECT DISTINCT seq FROM band_images) e
    JOIN standing s ON m.aqi BETWEEN s.lo AND s.hi
    GROUP BY m.aqi, e.seq
    HAVING list(s.aqi_id ORDER BY s.aqi_id) FILTER (s.since < e.seq AND s.until >= e.seq)
        IS DISTINCT FROM list(s.aqi_id ORDER BY s.aqi_id) FILTER (s.since <= e.seq AND s.until > e.seq)
)
SELECT c.id, c.af_id, c.aqi, c.last_seq,
    coalesce((SELECT list(aqi_id ORDER BY aqi_id) FROM standing s WHERE c.aqi BETWEEN s.lo AND s.hi AND s.since <= c.last_seq AND s.until > c.last_seq), []) AS levels_at_arrival,
    coalesce((SELECT list(aqi_id ORDER BY aqi_id) FROM standing s WHERE c.aqi BETWEEN s.lo AND s.hi AND s.until = 9223372036854775807), []) AS levels_now,
    coalesce((SELECT list(seq ORDER BY seq) FROM edited e WHERE e.aqi = c.aqi AND e.seq > c.last_seq), []) AS edits
FROM cur c
