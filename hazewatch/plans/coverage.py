"""Grid coverage: the share of district rows whose code has at least one grid area.

``covered`` counts distinct non-null district codes of current districts that equal the
code of some current area (exact match: case and blanks count); ``total`` counts current
district rows, null and repeated codes included. The rate is rounded half up to two
places and typed ``decimal(10,4)``; it is null when there are no districts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.operators.aggregates import rounded_rate
from hazewatch.operators.delta import state_transitions
from hazewatch.operators.running import running_sums
from hazewatch.operators.changelog import signed_images
from hazewatch.plans import state
from hazewatch.schemas import DISTRICT, GRID_COVERAGE_INDEX
from hazewatch.sinks import insert_into, publish_index
from hazewatch.sources import tables


def _area_codes(areas: DataFrame) -> DataFrame:
    return areas.where(F.col("district_id").isNotNull()).select("district_id").distinct()


def coverage_counts(districts: DataFrame, areas: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``covered`` and ``total`` per group of districts (one row overall without ``by``)."""
    flagged = districts.join(
        _area_codes(areas).withColumn("_has_area", F.lit(True)), "district_id", "left"
    )
    return flagged.groupBy(*by).agg(
        F.count_distinct(F.when(F.col("_has_area"), F.col("district_id"))).alias("covered"),
        F.count(F.lit(1)).alias("total"),
    )


def grid_coverage_of(districts: DataFrame, areas: DataFrame) -> DataFrame:
    """The single coverage document, keyed by the constant id '1' so that every
    recomputation overwrites the same document."""
    counts = coverage_counts(districts, areas)
    return insert_into(
        counts.select(F.lit("1"), rounded_rate(F.col("covered"), F.col("total"))), GRID_COVERAGE_INDEX
    )


def grid_coverage(spark: SparkSession, data_dir: str, publish: bool = True) -> DataFrame:
    """The coverage document; with ``publish``, it overwrites the single document '1'
    of the ``grid_coverage`` index."""
    doc = grid_coverage_of(state.load_current_districts(spark, data_dir), state.load_current_areas(spark, data_dir))
    return publish_index(doc, "grid_coverage") if publish else doc


def city_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = coverage_counts(
        state.load_current_districts(spark, data_dir), state.load_current_areas(spark, data_dir), by=["city_id"]
    )
    return counts.select(
        "city_id",
        F.col("covered").cast("bigint").alias("covered"),
        F.col("total").cast("bigint").alias("total"),
        rounded_rate(F.col("covered"), F.col("total")).alias("coverage_rate"),
    )


def uncovered_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current district rows whose code no current area carries (a null code never matches)."""
    districts = state.load_current_districts(spark, data_dir)
    return districts.join(_area_codes(state.load_current_areas(spark, data_dir)), "district_id", "left_anti").select(
        *DISTRICT.columns
    )


def coverage_history(district_changes: DataFrame, area_changes: DataFrame) -> DataFrame:
    """The coverage rate after every distinct change of either log, in log order.

    Each row's state before and after its change gives per-code deltas of district rows
    and area rows; running sums per code tell when a code becomes (un)covered, and
    running sums over positions give ``covered`` and ``total`` after every change.
    """
    d_signed = signed_images(district_changes, ["id", "district_id"], carry=("seq",))
    a_signed = signed_images(area_changes, ["id", "district_id"], carry=("seq",))
    positions = district_changes.select("seq").unionByName(area_changes.select("seq")).distinct()
    d_tr = state_transitions(d_signed, ["id"], ["district_id"])
    a_tr = state_transitions(a_signed, ["id"], ["district_id"])

    def code_deltas(tr: DataFrame, kind: str) -> DataFrame:
        return tr.select(
            "seq",
            F.inline(
                F.filter(
                    F.array(
                        F.when(F.col("prev").isNotNull(), F.struct(F.col("prev.district_id").alias("code"), F.lit(-1).alias("d"))),
                        F.when(F.col("cur").isNotNull(), F.struct(F.col("cur.district_id").alias("code"), F.lit(1).alias("d"))),
                    ),
                    lambda x: x.isNotNull(),
                )
            ),
        ).withColumn("kind", F.lit(kind))

    d_codes = code_deltas(d_tr, "district")
    total_delta = d_codes.groupBy("seq").agg(F.sum("d").alias("total_delta"))
    per_code = (
        d_codes.unionByName(code_deltas(a_tr, "area"))
        .where(F.col("code").isNotNull())
        .groupBy("code", "seq")
        .agg(
            F.sum(F.when(F.col("kind") == "district", F.col("d")).otherwise(0)).alias("dd"),
            F.sum(F.when(F.col("kind") == "area", F.col("d")).otherwise(0)).alias("da"),
        )
    )
    # The state before a position follows from the running sums minus that position's
    # own change, so no second ordered pass is needed.
    counts = running_sums(per_code, "seq", ["dd", "da"], partition_by=["code"])
    covered_after = (F.col("dd_run") > 0) & (F.col("da_run") > 0)
    covered_before = ((F.col("dd_run") - F.col("dd")) > 0) & ((F.col("da_run") - F.col("da")) > 0)
    covered_delta = (
        counts.select("seq", (covered_after.cast("int") - covered_before.cast("int")).alias("cd"))
        .groupBy("seq")
        .agg(F.sum("cd").alias("covered_delta"))
    )
    steps = positions.join(total_delta, "seq", "left").join(covered_delta, "seq", "left").select(
        "seq",
        F.coalesce("covered_delta", F.lit(0)).alias("covered"),
        F.coalesce("total_delta", F.lit(0)).alias("total"),
        F.lit(1).alias("step"),
    )
    running = running_sums(steps, "seq", ["covered", "total", "step"])
    rate_after = rounded_rate(F.col("covered_run"), F.col("total_run"))
    rate_before = rounded_rate(F.col("covered_run") - F.col("covered"), F.col("total_run") - F.col("total"))
    changed = (F.col("step_run") == 1) | ~rate_after.eqNullSafe(rate_before)
    return running.select("seq", rate_after.alias("coverage_rate"), changed.alias("changed"))


def grid_coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_history(
        tables.read_table(spark, data_dir, tables.DISTRICT_CHANGES),
        tables.read_table(spark, data_dir, tables.GRID_AREA_CHANGES),
    )

