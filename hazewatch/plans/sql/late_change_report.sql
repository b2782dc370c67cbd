WITH d AS (SELECT * FROM statistics_changes QUALIFY row_number() OVER (PARTITION BY seq ORDER BY ingested_at) = 1),
keyed AS (
    SELECT DISTINCT seq, op, ingested_at, id, af_id FROM (
        SELECT seq, op, ingested_at, before.id AS id, before.af_id AS af_id FROM d WHERE before IS NOT NULL
        UNION ALL
        SELECT seq, op, ingested_at, after.id, after.af_id FROM d WHERE after IS NOT NULL
    )
),
pairs AS (
    SELECT a.seq, a.op, a.id, a.af_id, b.seq AS overtaken_by, epoch_us(a.ingested_at) - epoch_us(b.ingested_at) AS lag_us
    FROM keyed a JOIN keyed b ON a.id = b.id AND a.af_id = b.af_id AND b.seq > a.seq AND b.ingested_at < a.ingested_at
)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY seq, id, af_id ORDER BY overtaken_by DESC) = 1
