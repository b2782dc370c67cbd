"""Comparing, archiving and repairing stored tables, over small made-up rows."""

import datetime as dt
import uuid

import pytest

from hazewatch.operators.compare import differing_rows
from hazewatch.plans.upkeep import DailyArchive
from hazewatch.schemas import MEASUREMENT
from hazewatch.session import work_dir


@pytest.mark.parametrize("rows_per_range", [1, 7, 1000])
def test_all_differing_rows_are_found(spark, rows_per_range):
    schema = "k long, a string, b string"
    old = [(k, "x", None) for k in range(40)] + [(50, None, "v"), (51, "", "v")]
    new = [(k, "x", None) for k in range(1, 40)] + [(50, "v", None), (51, None, "v"), (60, None, None)]
    found = differing_rows(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["k"], ["a", "b"], rows_per_range)
    assert sorted(map(tuple, found.collect())) == [
        (0, "surplus", None, None), (50, "outdated", "v", None), (51, "outdated", None, "v"), (60, "missing", None, None)
    ]


def _measurement(k, day, address="street"):
    # Made-up measurement row for the test.
    time = None if day is None else dt.datetime(2026, 3, day, 23, 59)
    return (k, k, "P1", None, "D1", address, 1, 1, 2, 2, 3, 3, None, time, "G1", "T1", "text", None)


def test_archive_follows_moves_to_and_from_other_days(spark):
    archive = DailyArchive(spark, f"{work_dir(spark, 'archive')}-{uuid.uuid4().hex}")

    def refresh(rows):
        table = spark.createDataFrame(rows, MEASUREMENT.schema)
        report = {(None if r.day is None else r.day.day): tuple(r)[1:] for r in archive.refresh(table).collect()}
        assert sorted(map(str, archive.read().drop("day").collect())) == sorted(map(str, table.collect()))
        return report

    assert archive.read() is None
    assert refresh([]) == {}
    assert refresh([_measurement(1, 4), _measurement(2, 5), _measurement(3, None)]) == {4: (0, 1, True), 5: (0, 1, True), None: (0, 1, True)}
    assert refresh([_measurement(1, 4), _measurement(2, None), _measurement(3, None)]) == {4: (1, 1, False), 5: (1, 0, True), None: (1, 2, True)}
    assert refresh([_measurement(1, 4), _measurement(2, None), _measurement(3, None)]) == {4: (1, 1, False), None: (2, 2, False)}
    assert refresh([]) == {4: (1, 0, True), None: (2, 0, True)}
