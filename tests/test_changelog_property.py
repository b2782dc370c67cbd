"""Property: for any change log — repeats, arbitrary arrival order, key changes, deletes
followed by stale updates — the latest-per-key reduction equals replaying the log in
position order."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hazewatch.operators.changelog import current_rows, signed_images

SCHEMA = "seq bigint, op string, before struct<k:bigint,v:int>, after struct<k:bigint,v:int>"

keys = st.integers(min_value=0, max_value=4)
values = st.integers(min_value=-3, max_value=3)
image = st.tuples(keys, values)


@st.composite
def change_logs(draw):
    records = []
    for seq in range(draw(st.integers(min_value=0, max_value=25))):
        kind = draw(st.sampled_from(["c", "u", "d", "u_one", "empty"]))
        before = draw(image) if kind in ("u", "d") else None
        after = draw(image) if kind in ("c", "u", "u_one") else None
        op = {"u_one": "u", "empty": "c"}.get(kind, kind)
        records.append((seq, op, before, after))
    repeats = draw(st.lists(st.sampled_from(records), max_size=5)) if records else []
    arrival = draw(st.permutations(records + repeats))
    return records, arrival


def replay(records):
    current = {}
    for _, _, before, after in sorted(records):
        if before is not None and (after is None or after[0] != before[0]):
            current.pop(before[0], None)
        if after is not None:
            current[after[0]] = after[1]
    return current


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(change_logs())
def test_latest_by_key_equals_ordered_replay(spark, log):
    records, arrival = log
    df = spark.createDataFrame(arrival, SCHEMA)
    got = {r.k: r.v for r in current_rows(signed_images(df, ["k", "v"]), ["k"]).collect()}
    assert got == replay(records)
