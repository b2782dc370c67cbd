SELECT seq, count(*) AS copies,
    count(DISTINCT (op, ts_ms, source, before, after, ingested_at)) = 1 AS identical,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM statistics_changes GROUP BY seq HAVING count(*) >= 2
