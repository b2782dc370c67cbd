WITH bands_images AS (
    SELECT seq, -1 AS weight, unnest(before) FROM aqi_level_changes WHERE before IS NOT NULL
    UNION ALL
    SELECT seq, 1 AS weight, unnest(after) FROM aqi_level_changes WHERE after IS NOT NULL
),
bands AS (
    SELECT * EXCLUDE (seq, weight) FROM bands_images
    QUALIFY row_number() OVER (PARTITION BY aqi_id ORDER BY seq DESC, weight DESC) = 1 AND weight = 1
)
SELECT a.aqi_id AS low_id, b.aqi_id AS high_id, greatest(a.aqi_min, b.aqi_min) AS overlap_min, least(a.aqi_max, b.aqi_max) AS overlap_max
FROM bands a JOIN bands b ON a.aqi_id < b.aqi_id
WHERE greatest(a.aqi_min, b.aqi_min) <= least(a.aqi_max, b.aqi_max)
