"""Hand-computed answers on small made-up tables, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hazewatch.operators.changelog import current_rows, latest_by_key, signed_images
from hazewatch.plans.coverage import coverage_counts, grid_coverage_of
from hazewatch.plans.state import median_seq
from hazewatch.schemas import BAND, DISTRICT, GRID_AREA

AS_OF = dt.date(2024, 1, 20)
T = dt.datetime

# Made-up measurements: (id, af_id, province_id, so2, co, spm, aqi, confirm_datetime).
BASE = [
    (1, 1, "P1", 1, 10, 5, 0, T(2024, 1, 13)),
    (1, 2, "P1", 2, 11, None, 50, T(2024, 1, 20, 23, 59, 59, 999999)),
    (2, 3, "P1", 100, 100, 100, 51, T(2024, 1, 12, 23, 59, 59, 999999)),
    (3, 4, "P2", -1, None, 7, 100, T(2024, 1, 15, 12)),
    (4, 5, "P2", -2, None, 8, None, T(2024, 1, 15, 12, 0, 0, 120000)),
    (5, 6, None, 9, 9, 9, 501, T(2024, 1, 16)),
    (6, 7, "P3", 9, 9, 9, 500, T(2024, 1, 21)),
    (7, 8, "P3", 9, 9, 9, 25, None),
    (8, 9, "P3", 9, 9, 9, -1, T(2024, 1, 1)),
]
M_SCHEMA = (
    "id bigint, af_id bigint, province_id string, so2_value int, co_value int, spm_value int, "
    "aqi int, confirm_datetime timestamp_ntz"
)
BANDS = [(1, "good", 0, 50), (2, "moderate", 51, 100), (3, "light", 101, 150), (4, "medium", 151, 200),
         (5, "heavy", 201, 300), (6, "severe", 301, 500)]


def measurements(spark, rows=BASE):
    return spark.createDataFrame(rows, M_SCHEMA)


def bands(spark, rows=BANDS):
    return spark.createDataFrame(rows, "aqi_id bigint, chinese_explain string, aqi_min int, aqi_max int")


DISTRICTS = [(1, "D1"), (2, "D1"), (3, "D2"), (4, "D3"), (5, None), (6, "D4")]
AREAS = [(1, "D1"), (2, "D1"), (3, "D2"), (4, "D9"), (5, None)]


def rate(spark, districts=DISTRICTS, areas=AREAS):
    d = spark.createDataFrame([(i, c, f"name {i}", "C1") for i, c in districts], DISTRICT.schema)
    a = spark.createDataFrame([(i, c, f"area {i}") for i, c in areas], GRID_AREA.schema)
    return grid_coverage_of(d, a).first()["coverage_rate"]


@pytest.mark.parametrize(
    "areas, expected",
    [
        (AREAS, Decimal("33.3300")),
        (AREAS[1:], Decimal("33.3300")),
        (AREAS[2:], Decimal("16.6700")),
        ([], Decimal("0.0000")),
    ],
)
def test_coverage_rounds_to_hundredths(spark, areas, expected):
    assert rate(spark, areas=areas) == expected


def test_coverage_half_up_tie(spark):
    districts = DISTRICTS + [(100 + i, f"X{i}") for i in range(58)]
    assert rate(spark, districts=districts) == Decimal("3.1300")


def test_coverage_without_districts_is_null(spark):
    assert rate(spark, districts=[]) is None


def test_coverage_codes_match_exactly(spark):
    d = spark.createDataFrame([(1, "d1", "a", "C"), (2, " D1", "b", "C"), (3, "D1", "c", "C")], DISTRICT.schema)
    a = spark.createDataFrame([(1, "D1", "x")], GRID_AREA.schema)
    row = coverage_counts(d, a).first()
    assert (row.covered, row.total) == (1, 3)


CHANGE_SCHEMA = (
    "seq bigint, op string, before struct<id:bigint,district_id:string>, "
    "after struct<id:bigint,district_id:string>"
)


def test_latest_by_key_through_delete_reinsert_and_key_change(spark):
    changes = spark.createDataFrame(
        [
            (1, "c", None, (1, "A")),
            (2, "u", (1, "A"), (1, "B")),
            (3, "d", (1, "B"), None),
            (4, "c", None, (1, "C")),
            (5, "c", None, (2, "X")),
            (6, "u", (2, "X"), (3, "X")),
            (7, "c", None, (4, "Y")),
            (9, "d", (4, "Y"), None),
            (8, "u", (4, "Y"), (4, "Z")),
            (8, "u", (4, "Y"), (4, "Z")),
        ],
        CHANGE_SCHEMA,
    )
    signed = signed_images(changes, ["id", "district_id"])
    current = {r.id: r.district_id for r in current_rows(signed, ["id"]).collect()}
    assert current == {1: "C", 3: "X"}
    latest = {r.id: (r.seq, r.weight) for r in latest_by_key(signed, ["id"]).collect()}
    assert latest[2] == (6, -1) and latest[4] == (9, -1)


def test_source_table_selection_is_exact(spark):
    from hazewatch.sources.changelog import select_source_table

    # Made-up server-wide log records.
    rows = [
        (1, ("aq_ops", "statistics")),
        (2, ("aq_ops_bak", "statistics")),
        (3, ("aq_ops", "grid_member")),
        (4, ("AQ_OPS", "statistics")),
        (5, ("aq_ops", "statistics")),
    ]
    df = spark.createDataFrame(rows, "seq bigint, source struct<db:string,`table`:string>")
    assert [r.seq for r in select_source_table(df, "aq_ops", "statistics").orderBy("seq").collect()] == [1, 5]


def test_typed_changes_casts_images_to_declared_types(spark):
    from hazewatch.sources.changelog import typed_changes

    raw = spark.createDataFrame(
        [(1, "c", 5, None, None, (7, "D7", "area 7"), None)],
        "seq int, op string, ts_ms int, source struct<db:string>, before struct<id:int,district_id:string,area_name:string>, "
        "after struct<id:int,district_id:string,area_name:string>, ingested_at timestamp",
    )
    typed = typed_changes(raw, GRID_AREA)
    assert typed.schema["seq"].dataType.typeName() == "long"
    assert typed.schema["after"].dataType == GRID_AREA.schema
    assert typed.first().after.id == 7


def test_instant_to_local_is_independent_of_session_zone(spark):
    from hazewatch.functions.columns import instant_to_local

    df = spark.createDataFrame([("2026-03-05T16:30:00.5Z",)], "t string").select(
        F.col("t").try_cast("timestamp").alias("ts")
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(instant_to_local(F.col("ts")).alias("l")).first().l
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == dt.datetime(2026, 3, 6, 0, 30, 0, 500000)


def test_insert_into_maps_by_position_and_casts(spark):
    from pyspark.sql import types as PT

    from hazewatch.sinks import insert_into

    sink = PT.StructType([PT.StructField("id", PT.StringType()), PT.StructField("coverage_rate", PT.DecimalType(10, 4))])
    out = insert_into(spark.createDataFrame([(1, 33.33)], "a int, b double"), sink)
    assert out.columns == ["id", "coverage_rate"]
    assert out.first().coverage_rate == Decimal("33.3300")
    with pytest.raises(ValueError):
        insert_into(spark.createDataFrame([(1,)], "a int"), sink)


def test_validation_quarantines_and_passes_the_rest(spark):
    from hazewatch.plans.measurements import passing_changes, validate_changes

    schema = (
        "seq bigint, op string, ts_ms bigint, source struct<db:string>, before struct<id:bigint,af_id:bigint>, "
        "after struct<id:bigint,af_id:bigint>, ingested_at timestamp"
    )
    t = dt.datetime(2026, 3, 9)
    # Made-up log records, some deliberately broken.
    rows = [
        (1, "c", 1, None, None, (1, 1), t),
        (2, "x", 1, None, None, (1, 1), t),
        (3, "u", 1, None, None, (1, 1), t),
        (4, "c", 1, None, None, (None, 1), t),
        (5, "c", 1, None, None, (2, 2), t),
        (5, "c", 1, None, None, (2, 3), t),
        (6, "d", 1, None, (1, 1), None, t),
        (6, "d", 1, None, (1, 1), None, t),
    ]
    changes = spark.createDataFrame(rows, schema)
    report = validate_changes(changes)
    assert {(r.seq, r.reason) for r in report.collect()} == {
        (2, "bad_op"), (3, "missing_image"), (4, "null_key"), (5, "conflict")
    }
    assert sorted(r.seq for r in passing_changes(changes, report).collect()) == [1, 6, 6]


def test_publishing_replaces_an_index_with_a_new_version(spark, tmp_path):
    from hazewatch.session import committed_versions
    from hazewatch.sinks import publish_index

    target = str(tmp_path / "index")
    first = publish_index(spark.createDataFrame([("1", 1)], "id string, n int"), "test_index", target)
    second = publish_index(spark.createDataFrame([("2", 2)], "id string, n int"), "test_index", target)
    versions = committed_versions(spark, target, "v=")
    assert len(versions) == 2
    assert spark.read.parquet(versions[-1][1]).collect() == second.collect() != first.collect()


def test_bulk_requests_and_files_are_bounded(spark, tmp_path):
    import glob
    import json

    from hazewatch.plans.replication import bulk_requests, write_bulk_files

    # Made-up index actions: every third key removed.
    actions = spark.createDataFrame(
        [(f"{i}_1", "delete" if i % 3 == 0 else "index", None if i % 3 == 0 else json.dumps({"id": i})) for i in range(50)],
        "doc_id string, action string, doc string",
    ).repartition(3)
    requests = bulk_requests(actions, max_actions=7)
    out = str(tmp_path / "requests")
    requests.write.parquet(out)
    written = spark.read.parquet(out)
    sizes = [r["count"] for r in written.groupBy("request_no").count().collect()]
    assert sum(sizes) == 50 and max(sizes) <= 7
    bulk = str(tmp_path / "bulk")
    write_bulk_files(written, bulk, max_actions=7)
    lines = []
    for name in glob.glob(f"{bulk}/*.txt"):
        own = open(name, encoding="utf-8").read().splitlines()
        assert 0 < sum('"_index"' in line for line in own) <= 7
        lines += own
    metas = [json.loads(line) for line in lines if line.startswith('{"index"') or line.startswith('{"delete"')]
    assert len(metas) == 50 and len(lines) == 50 + sum(1 for i in range(50) if i % 3)
    assert {m.get("delete", m.get("index"))["_index"] for m in metas} == {"statistics_es"}


def test_quarantine_reasons_include_partly_parsed_truncation(spark):
    from hazewatch.sources.feed import quarantined_messages

    # Made-up feed messages, several deliberately corrupted.
    msgs = [
        (0, '{"op":"c","after":{"af_id":1},"source":{"db":"aq_ops","table":"aqi_feedback"}}'),
        (1, '{"before":null,"after":{"af_id":4710,"tel_id":"1","est'),
        (2, "[1,2]"),
        (3, '{"ts_ms": 5}'),
        (4, '{"op":"x","after":{"af_id":1}}'),
        (5, '{"op":"u","after":{"af_id":1}}'),
        (6, None),
        (6, None),
        (7, '{"op":"d","before":{"af_id":2},"source":{"db":"other","table":"grid_member"}}'),
    ]
    feed = spark.createDataFrame(
        [(o, 0, "t", None, v, dt.datetime(2026, 3, 9)) for o, v in msgs],
        "msg_offset bigint, msg_partition int, topic string, msg_key string, msg_value string, msg_timestamp timestamp",
    )
    got = {r.msg_offset: r.reason for r in quarantined_messages(feed).collect()}
    assert got == {1: "malformed", 2: "malformed", 3: "no_op", 4: "bad_op", 5: "missing_image"}


def test_empty_snapshot_lets_every_change_apply(spark):
    from hazewatch.plans.state import current_measurements
    from hazewatch.schemas import MEASUREMENT, SNAPSHOT_SCHEMA, changelog_schema

    def row(i, aqi):
        # Made-up measurement image.
        return (i, i, "P1", None, None, None, None, None, None, None, None, None, aqi, None, None, None, None, None)

    t = dt.datetime(2026, 3, 9)
    changes = spark.createDataFrame(
        [(1, "c", 0, None, None, row(1, 10), t), (2, "c", 0, None, None, row(2, 20), t), (3, "d", 0, None, row(1, 10), None, t)],
        changelog_schema(MEASUREMENT),
    )
    empty = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    got = {(r.id, r.aqi, r.last_seq) for r in current_measurements(empty, changes, columns=["aqi"]).collect()}
    assert got == {(2, 20, 2)}


def test_median_position_is_exact_in_a_long_log(spark):
    def median(log):
        return spark.range(1).select(median_seq(log)).first()[0]

    log = spark.range(6_000_000).select((F.col("id") * 7_919 % 6_000_000 * 3 + 5).alias("seq"))
    assert median(log) == 2_999_999 * 3 + 5
    few = spark.createDataFrame([(4,), (4,), (9,), (None,), (10**15,)], "seq long")
    assert median(few) == 4 and median(few.where("seq > 4")) == 9 and median(few.where("seq > 10")) == 10**15
    assert median(few.where("false")) is None
