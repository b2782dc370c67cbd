WITH d AS (SELECT * FROM statistics_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY ingested_at) = 1)
SELECT seq, op, -1 AS weight, unnest(before) FROM d WHERE before IS NOT NULL
UNION ALL
SELECT seq, op, 1 AS weight, unnest(after) FROM d WHERE after IS NOT NULL
