WITH pos AS (SELECT max(snapshot_pos) AS p FROM statistics_snapshot),
d AS (SELECT * FROM statistics_changes WHERE seq > (SELECT p FROM pos) QUALIFY row_number() OVER (PARTITION BY seq ORDER BY ingested_at) = 1),
keyed AS (
    SELECT seq, ingested_at, before.id AS id, before.af_id AS af_id, -1 AS weight FROM d WHERE before IS NOT NULL
    UNION ALL
    SELECT seq, ingested_at, after.id, after.af_id, 1 FROM d WHERE after IS NOT NULL
),
per_record AS (SELECT id, af_id, seq, max(weight) AS weight, min(ingested_at) AS ingested_at FROM keyed GROUP BY ALL),
decided AS (SELECT * FROM per_record QUALIFY row_number() OVER (PARTITION BY id, af_id ORDER BY seq DESC) = 1)
SELECT x.id, x.af_id, x.seq AS deleted_seq,
    (SELECT count(*) FROM per_record r WHERE r.id = x.id AND r.af_id = x.af_id AND r.seq < x.seq AND r.ingested_at > x.ingested_at) AS late_arrivals
FROM decided x WHERE x.weight = -1
