"""The AQI forecast against what then came, and against a plain mean."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hazewatch.plans import state
from hazewatch.plans.forecast import AS_OF, aqi_forecast


def _mean(values):
    return sum(values) / len(values)


@pytest.mark.parametrize("as_of", [AS_OF, dt.date(2026, 3, 16)])
def test_nearer_than_the_mean_of_the_last_days(spark, sf001, as_of):
    rows = state.load_current_measurements(spark, sf001, columns=["province_id", "aqi", "confirm_datetime"])
    rows = rows.select("province_id", F.col("confirm_datetime").cast("date").alias("day"), "aqi")
    actual, recent = defaultdict(list), defaultdict(list)
    for province, day, aqi in rows.where("aqi is not null and day is not null").collect():
        actual[province, day].append(aqi)
        if as_of - dt.timedelta(7) <= day <= as_of:
            recent[province].append(aqi)
    overall = _mean([x for values in recent.values() for x in values])
    ours, plain = [], []
    for province, day, predicted in aqi_forecast(rows, as_of).collect():
        if (province, day) in actual:
            ours.append(abs(predicted - _mean(actual[province, day])))
            plain.append(abs((_mean(recent[province]) if recent[province] else overall) - _mean(actual[province, day])))
    assert len(ours) >= 100 and _mean(ours) < _mean(plain)


def test_provinces_that_truly_differ_keep_their_own_level(spark):
    days = [dt.date(2026, 3, d) for d in range(1, 25)]
    rows = [(p, day, base + k % 5) for p, base in (("A", 40), ("B", 200), (None, 90)) for k, day in enumerate(days)]
    rows += [("A", dt.date(2026, 3, 25), 400), ("C", dt.date(2026, 3, 25), 10), ("D", None, 10), ("E", days[0], None), ("F", dt.date(1990, 1, 1), 70)]
    table = spark.createDataFrame(rows, "province_id string, day date, aqi int")
    found = aqi_forecast(table, AS_OF).collect()
    assert {r.province_id for r in found} == {"A", "B", None, "F"} and len(found) == 28
    level = {r.province_id: r.predicted_aqi for r in found}
    assert abs(level["A"] - 42) < 2 and abs(level["B"] - 202) < 2 and abs(level[None] - 92) < 2


def test_one_value_and_none(spark):
    one = spark.createDataFrame([("A", AS_OF, 50)], "province_id string, day date, aqi int")
    assert [r.predicted_aqi for r in aqi_forecast(one, AS_OF).collect()] == [50.0] * 7
    assert aqi_forecast(one.where("aqi < 0"), AS_OF).count() == 0
