"""Views over any stretch of days, from totals stored per province and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.operators.aggregates import truncated_mean
from hazewatch.plans import averages, state
from hazewatch.schemas import MEASURES
from hazewatch.session import work_dir

RANGE_START = dt.date(2026, 3, 5)
RANGE_END = dt.date(2026, 3, 19)


def window_history(totals: DataFrame, days: int = averages.WINDOW_DAYS) -> DataFrame:
    """The averages of the moving window for every date, from ``averages.daily_totals``.

    A day counts for its own window and for those of the ``days`` dates after it, so dates without
    measurements have rows too.
    """
    sums = [c for c in totals.columns if c not in ("province_id", "day")]
    dated = totals.select("province_id", F.explode(F.sequence("day", F.date_add("day", days))).alias("as_of"), *sums)
    windows = dated.groupBy("as_of", "province_id").agg(*[F.sum(c).alias(c) for c in sums])
    short = [m.removesuffix("_value") for m in MEASURES]
    return windows.select(
        "as_of",
        "province_id",
        *[truncated_mean(F.col(f"{s}_sum"), F.col(f"{s}_n")).alias(f"avg_{m}") for s, m in zip(short, MEASURES)],
        F.col("rows").alias("measurements"),
    )


def province_window_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province averages of the eight-day window for every calendar day."""
    return window_history(averages.province_daily_averages(spark, data_dir))


def write_reporting_days(measurements: DataFrame, table_dir: str) -> None:
    """Store which districts measured on which day, as bitmaps per province and day.

    Districts are numbered once (``districts``); a bitmap (``days``) marks the numbers of
    up to 32,768 districts. Bitmaps of different days merge into exact distinct counts.
    """
    spark = measurements.sparkSession
    known = measurements.where(F.col("district_id").isNotNull() & F.col("confirm_datetime").isNotNull())
    known.select("district_id").distinct().withColumn("number", F.monotonically_increasing_id() + 1).write.parquet(f"{table_dir}/districts")
    numbers = spark.read.parquet(f"{table_dir}/districts")
    reported = known.select("province_id", F.col("confirm_datetime").cast("date").alias("day"), "district_id").distinct()
    marked = reported.join(numbers, "district_id").groupBy("province_id", "day", F.bitmap_bucket_number("number").alias("bucket"))
    marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("districts")).write.parquet(f"{table_dir}/days")


def districts_in_periods(days: DataFrame, periods: Column) -> DataFrame:
    """Exact number of districts per province and period; ``periods`` lists the structs
    (``period``, ``first_day``) that a ``day`` belongs to."""
    dated = days.select("province_id", "bucket", "districts", F.inline(periods))
    merged = dated.groupBy("province_id", "period", "first_day", "bucket").agg(F.bitmap_or_agg("districts").alias("districts"))
    return merged.groupBy("province_id", "period", "first_day").agg(F.sum(F.bitmap_count("districts")).alias("districts"))


def districts_between(days: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Exact number of districts per province that measured from ``start`` to ``end``, both included."""
    inside = days.where(F.col("day").between(F.lit(start), F.lit(end)))
    return districts_in_periods(inside, F.array(F.struct(F.lit("range").alias("period"), F.lit(start).alias("first_day"))))


def reporting_districts_by_period(
    spark: SparkSession, data_dir: str, range_start: dt.date = RANGE_START, range_end: dt.date = RANGE_END, table_dir: str | None = None
) -> DataFrame:
    """Districts with measurements per province and day, week, month, year, and for one chosen range of dates."""
    target = table_dir or work_dir(spark, "reporting_days")
    write_reporting_days(
        state.load_current_measurements(spark, data_dir, columns=["province_id", "district_id", "confirm_datetime"]), target
    )
    days = spark.read.parquet(f"{target}/days")
    calendar = [F.struct(F.lit("day").alias("period"), F.col("day").alias("first_day"))]
    calendar += [F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("first_day")) for p in ("week", "month", "year")]
    return districts_in_periods(days, F.array(*calendar)).unionByName(districts_between(days, range_start, range_end))
