"""Level alerts over small invented measurements, in micro-batches of any size."""

import datetime as dt


from hazewatch.schemas import BAND, MEASUREMENT, changelog_schema
from hazewatch.session import work_dir
from hazewatch.streaming.alerts import LevelAlerts

START = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
LOCAL = dt.datetime(2026, 3, 10, 8)


def record(seq, minute, district, aqi, confirmed, op="c"):
    image = {**dict.fromkeys(MEASUREMENT.columns), "id": seq, "af_id": seq, "district_id": district, "aqi": aqi}
    image["confirm_datetime"] = None if confirmed is None else LOCAL + dt.timedelta(minutes=confirmed)
    sides = {"before": image} if op == "d" else {"after": image}
    return {"seq": seq, "op": op, "ts_ms": 0, "source": None, "before": None, "after": None, **sides, "ingested_at": START + dt.timedelta(minutes=minute)}


def alerts_of(spark, rows, size, replay=False):
    bands = [(1, 0, 50), (2, 51, 100), (3, 90, 200)]
    job = LevelAlerts(spark, work_dir(spark, "alert_test"), compact_every=2)
    filled = [{**dict.fromkeys(BAND.columns), "aqi_id": k, "aqi_min": low, "aqi_max": high, "take_steps": f"step {k}"} for k, low, high in bands]
    job.start(spark.createDataFrame(filled, BAND.schema))
    for number, low in enumerate(range(0, max(len(rows), 1), size)):
        batch = spark.createDataFrame(rows[low : low + size], changelog_schema(MEASUREMENT))
        for _ in range(2 if replay else 1):
            job.process(batch, number)
    found = job.alerts().orderBy("ingested_at", "seq").select("seq", "district_id", "previous_aqi_id", "aqi_id", "take_steps")
    return [tuple(r) for r in found.collect()]


def test_batches_and_replays_change_nothing(spark):
    rows = [
        record(1, 0, "A", 20, 0),
        record(3, 1, "A", 30, 1),  # same level
        record(2, 2, "A", 95, 2),  # in two bands: the one that begins higher
        record(4, 3, "A", 60, 1),  # confirmed before one that counted
        record(5, 4, "A", 60, 5 + 24 * 60),  # over a day ahead
        record(6, 5, "B", 60, 5),
        record(6, 5, "B", 60, 5),  # delivered twice
        record(7, 5, "B", 10, 5),
        record(6, 5, "B", 60, 5),  # and again, after a later one
        record(8, 6, "A", 95, 6, op="d"),
        record(9, 7, None, 10, 7),
        record(10, 7, "A", 999, 7),
        record(11, 7, "A", None, 7),
        record(12, 7, "A", 10, None),
        record(13, 8, "A", 60, 2),  # confirmed at the same time as the last that counted
    ]
    expected = [
        (1, "A", None, 1, "step 1"),
        (2, "A", 1, 3, "step 3"),
        (6, "B", None, 2, "step 2"),
        (7, "B", 2, 1, "step 1"),
        (13, "A", 3, 2, "step 2"),
    ]
    assert alerts_of(spark, rows, 100) == expected
    assert alerts_of(spark, rows, 4, replay=True) == expected


def test_nothing_arrived(spark):
    assert alerts_of(spark, [], 5) == []
