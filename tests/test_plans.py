"""Physical plans: no Python in the row path, no cartesian products, and filters and
column pruning reaching the Parquet scans."""

import os
import re

import pytest

from hazewatch.plans import measurements


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_fields(df) -> list[set[str]]:
    """The fields of the row images that each scan of the measurement log reads."""
    plan = df._jdf.queryExecution().explainString(df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    scans = re.findall(r"statistics_changes\.parquet.*?ReadSchema: ([^\n]*)", plan, re.S)
    return [set(re.findall(r"(\w+):", part)) for scan in scans for part in re.findall(r"(?:before|after):struct<([^>]*)>", scan)]


@pytest.mark.parametrize(
    "job, fields",
    [
        (measurements.late_change_report, {"id", "af_id"}),
        (measurements.statistics_delete_markers, {"id", "af_id"}),
    ],
)
def test_change_scan_reads_only_what_is_needed(spark, job, fields):
    found = read_fields(job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    assert found and all(x == fields for x in found), found
