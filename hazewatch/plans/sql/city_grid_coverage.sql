WITH districts_images AS (
    SELECT seq, -1 AS weight, unnest(before) FROM district_changes WHERE before IS NOT NULL
    UNION ALL
    SELECT seq, 1 AS weight, unnest(after) FROM district_changes WHERE after IS NOT NULL
),
districts AS (
    SELECT * EXCLUDE (seq, weight) FROM districts_images
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, weight DESC) = 1 AND weight = 1
),
areas_images AS (
    SELECT seq, -1 AS weight, unnest(before) FROM grid_area_changes WHERE before IS NOT NULL
    UNION ALL
    SELECT seq, 1 AS weight, unnest(after) FROM grid_area_changes WHERE after IS NOT NULL
),
areas AS (
    SELECT * EXCLUDE (seq, weight) FROM areas_images
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, weight DESC) = 1 AND weight = 1
),
c AS (
    SELECT city_id, count(DISTINCT CASE WHEN district_id IN (SELECT district_id FROM areas) THEN district_id END) AS covered,
        count(*) AS total
    FROM districts GROUP BY city_id
)
SELECT city_id, covered, total, CASE WHEN total > 0 THEN CAST(CAST((20000 * covered + total) // (2 * total) AS DECIMAL(20, 0)) / 100 AS DECIMAL(10, 4)) END AS coverage_rate FROM c
