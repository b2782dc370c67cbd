"""Change-by-change histories against brute force: replay each log record in order and
recompute the view from scratch after every one."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from hazewatch.plans.coverage import coverage_history
from hazewatch.session import work_dir
from hazewatch.sources import tables
from hazewatch.streaming.histories import ProvinceAverageHistory

FOLDERS = ["sf0.01", "odd"]


def folder(name):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(root.rstrip("/")), name)


def records(data_dir, name):
    rows = pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()
    by_seq = {}
    for r in rows:
        by_seq.setdefault(r["seq"], r)
    return [by_seq[s] for s in sorted(by_seq)]


def apply(current, rec, key):
    before, after = rec["before"], rec["after"]
    if before is not None:
        k = tuple(before[c] for c in key)
        if after is None or tuple(after[c] for c in key) != k:
            current.pop(k, None)
    if after is not None:
        current[tuple(after[c] for c in key)] = after


def rate(districts, areas):
    codes = {a["district_id"] for a in areas.values() if a["district_id"] is not None}
    total = len(districts)
    if total == 0:
        return None
    covered = len({d["district_id"] for d in districts.values() if d["district_id"] in codes})
    return (Decimal(covered * 100) / Decimal(total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("slices", [1, 16])
@pytest.mark.parametrize("name", FOLDERS)
def test_coverage_history_matches_replay(spark, with_slices, name, slices):
    with_slices(slices)
    data_dir = folder(name)
    d_recs = [("d", r) for r in records(data_dir, tables.DISTRICT_CHANGES)]
    a_recs = [("a", r) for r in records(data_dir, tables.GRID_AREA_CHANGES)]
    districts, areas, expected, last = {}, {}, {}, object()
    for kind, r in sorted(d_recs + a_recs, key=lambda x: x[1]["seq"]):
        apply(districts if kind == "d" else areas, r, ["id"])
        value = rate(districts, areas)
        expected[r["seq"]] = (value, value != last)
        last = value
    got = coverage_history(
        tables.read_table(spark, data_dir, tables.DISTRICT_CHANGES),
        tables.read_table(spark, data_dir, tables.GRID_AREA_CHANGES),
    ).collect()
    assert {r.seq: (r.coverage_rate, r.changed) for r in got} == expected


def means(rows, as_of):
    lo = as_of - dt.timedelta(days=7)
    groups = {}
    for r in rows.values():
        ts = r["confirm_datetime"]
        if ts is None or not (lo <= ts.date() <= as_of):
            continue
        groups.setdefault(r["province_id"], []).append(r)
    out = {}
    for p, rs in groups.items():
        vals = []
        for m in ("so2_value", "co_value", "spm_value", "aqi"):
            xs = [r[m] for r in rs if r[m] is not None]
            vals.append(float(int(sum(xs) / len(xs))) if xs else None)
        out[p] = tuple(vals)
    return out


def arrival_replay(data_dir, as_of):
    """Rows that the stream should write: records in order of arrival, older ones than a key has ignored."""
    snap_rows = pq.read_table(os.path.join(data_dir, "statistics_snapshot.parquet")).to_pylist()
    pos = max(r["snapshot_pos"] for r in snap_rows)
    current = {(r["id"], r["af_id"]): r for r in snap_rows}
    decided = dict.fromkeys(current, pos)
    last = {p: (v, False) for p, v in means(current, as_of).items()}
    expected = {(pos, None, p, *v, gone) for p, (v, gone) in last.items()}
    for rec in sorted(records(data_dir, tables.STATISTICS_CHANGES), key=lambda r: (r["ingested_at"], r["seq"])):
        if rec["seq"] <= pos:
            continue
        keys = {tuple(rec[side][c] for c in ("id", "af_id")): rec[side] for side in ("before", "after") if rec[side] is not None}
        for key in keys:
            if rec["seq"] > decided.get(key, -1):
                decided[key] = rec["seq"]
                if rec["after"] is not None and keys[key] is rec["after"]:
                    current[key] = rec["after"]
                else:
                    current.pop(key, None)
        now = means(current, as_of)
        for p in set(now) | set(last):
            row = (now[p], False) if p in now else ((None,) * 4, True)
            if last.get(p, ((None,) * 4, True)) != row:
                last[p] = row
                expected.add((rec["seq"], rec["ingested_at"], p, *row[0], row[1]))
    return expected


@pytest.mark.parametrize(("name", "batches"), [("sf0.01", 4), ("odd", 1), ("odd", 5)])
def test_streamed_history_matches_replay_by_arrival(spark, name, batches):
    data_dir = folder(name)
    as_of = dt.date(2026, 3, 31)
    changes = tables.read_table(spark, data_dir, tables.STATISTICS_CHANGES)
    arrivals = sorted({r.ingested_at for r in changes.select("ingested_at").collect()})
    cuts = [arrivals[len(arrivals) * k // batches] for k in range(batches)] + [dt.datetime(2100, 1, 1)]
    job = ProvinceAverageHistory(spark, work_dir(spark, "history-test"), as_of, compact_every=2)
    job.start(tables.read_table(spark, data_dir, tables.STATISTICS_SNAPSHOT))
    for k in range(batches):
        part = changes.where((F.col("ingested_at") >= F.lit(cuts[k])) & (F.col("ingested_at") < F.lit(cuts[k + 1])))
        job.process(part, k)
    got = job.history().collect()
    expected = arrival_replay(data_dir, as_of)
    plain = {(r[0], None if r[1] is None else r[1].replace(tzinfo=dt.timezone.utc), *r[2:]) for r in map(tuple, got)}
    assert plain == expected and len(got) == len(expected)
    # A replay of the last micro-batch adds no row twice and loses none.
    job.process(part, batches - 1)
    assert sorted(map(str, job.history().collect())) == sorted(map(str, got))
