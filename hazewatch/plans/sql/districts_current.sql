WITH districts_images AS (
    SELECT seq, -1 AS weight, unnest(before) FROM district_changes WHERE before IS NOT NULL
    UNION ALL
    SELECT seq, 1 AS weight, unnest(after) FROM district_changes WHERE after IS NOT NULL
),
districts AS (
    SELECT * EXCLUDE (seq, weight) FROM districts_images
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, weight DESC) = 1 AND weight = 1
)
SELECT * FROM districts
