"""What jobs leave in storage: replaced indexes, appended history, compacted state."""

import json
import uuid

import pytest

from hazewatch.plans import measurements, state, views
from hazewatch.session import committed_versions, shared_root
from hazewatch.sinks import append_new, read_appended


@pytest.fixture
def folder(spark):
    return f"{shared_root(spark)}/stored-{uuid.uuid4().hex}"


def _rows(df):
    return sorted(map(str, df.collect()))


def test_refresh_replaces_every_index_in_full(spark, sf001, folder):
    views.refresh_air_quality_views(spark, sf001, out_dir=folder)
    # No measurement is this old, so the second run must leave no province behind.
    docs = views.refresh_air_quality_views(spark, sf001, as_of="1990-01-01", out_dir=folder).collect()
    newest = {index: spark.read.parquet(committed_versions(spark, f"{folder}/{index}", "v=")[-1][1]) for index in views.DOCUMENT_KEYS}
    assert newest["statistics_province"].count() == 0
    assert {(d["index"], d["doc_id"]) for d in docs} == {
        (index, str(row[views.DOCUMENT_KEYS[index]])) for index, rows in newest.items() for row in rows.collect()
    }
    coverage = newest["grid_coverage"].first()
    written = json.loads(next(d["doc"] for d in docs if d["index"] == "grid_coverage"))
    assert set(written) == set(coverage.asDict())
    assert float(written["coverage_rate"]) == float(coverage["coverage_rate"])


def test_only_rows_with_new_keys_are_appended(spark, folder):
    schema = "seq long, province_id string, value int"
    for rows in ([(1, None, 1), (1, "a", 2)], [(1, None, 9), (1, "a", 9), (2, None, 3)], [(2, None, 4)]):
        append_new(spark.createDataFrame(rows, schema), ["seq", "province_id"], folder)
    assert sorted((r.seq, r.value) for r in read_appended(spark, folder).collect()) == [(1, 1), (1, 2), (2, 3)]


def test_compaction_replaces_the_stored_state(spark, sf001, folder):
    for _ in range(2):
        found = measurements.compact_statistics_state(spark, sf001, table_dir=folder)
    versions = committed_versions(spark, folder, "v=")
    assert len(versions) == 2
    assert _rows(spark.read.parquet(versions[-1][1])) == _rows(found)


@pytest.mark.parametrize("cut", ["2026-03-01T00:00:00Z", "2026-03-15T12:00:00Z", "2027-01-01T00:00:00Z"])
def test_replay_after_compaction_equals_the_full_history(spark, sf001, folder, cut):
    replayed = measurements.statistics_compaction_replay(spark, sf001, cut=cut, table_dir=folder)
    whole = state.load_current_measurements(spark, sf001)
    assert _rows(replayed.select(whole.columns)) == _rows(whole)


def test_stale_update_does_not_revive_a_removed_key(spark, sf001):
    changes = measurements._changes(spark, sf001)
    snapshot, _ = state.load_measurement_inputs(spark, sf001)
    compacted = state.measurement_state(snapshot, changes)
    removed = compacted.where("deleted")
    assert removed.count()
    assert measurements.replay_tail(removed, changes.join(removed.select("last_seq"), changes.seq < removed.last_seq, "left_semi").where("op = 'u'")).join(
        removed.select("id", "af_id"), ["id", "af_id"]
    ).count() == 0
