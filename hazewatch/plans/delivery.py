"""How long changes take from commit to arrival, to watch the health of the change capture."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazewatch.sources import tables
from hazewatch.sources.feed import is_valid_change, parse_feed

LOGS = {
    "statistics": tables.STATISTICS_CHANGES,
    "aqi": tables.AQI_LEVEL_CHANGES,
    "districts": tables.DISTRICT_CHANGES,
    "grid_manager_area": tables.GRID_AREA_CHANGES,
}
_COARSE_MS = 60_000
_HOUR_MS = 3_600_000


def log_arrivals(changes: DataFrame) -> DataFrame:
    """Commit time (``ts_ms``) and first arrival (``arrived``) of every change of a typed log."""
    return changes.groupBy("seq").agg(F.min("ts_ms").alias("ts_ms"), F.min("ingested_at").alias("arrived")).drop("seq")


def feed_arrivals(feed: DataFrame) -> DataFrame:
    """The same for the valid changes of the report feed; messages at one binlog position are one change."""
    parsed = parse_feed(feed.withColumn("msg_key", F.col("msg_timestamp")))  # the time takes the unused key's place
    valid = parsed.where(is_valid_change() & F.col("m.source.ts_ms").isNotNull())
    placed = valid.groupBy("file_no", F.col("m.source.pos").alias("pos"), F.col("m.source.row").alias("row_no"))
    return placed.agg(F.min("m.source.ts_ms").alias("ts_ms"), F.min("msg_key").alias("arrived")).select("ts_ms", "arrived")


def lag_report(arrivals: DataFrame) -> DataFrame:
    """Exact median, 95th percentile and maximum of the lags per ``table_name`` and UTC hour of the commit.

    Lags are first counted by minute, which tells in which minute each rank lies. Only the
    lags of that minute are then put in order, so that no task sorts a busy hour's changes.
    Changes without a commit or arrival time have no lag and do not count.
    """
    group = ["table_name", "hour_ms"]
    lag = F.expr("(unix_micros(arrived) - ts_ms * 1000) div 1000")
    known = arrivals.select("table_name", (F.col("ts_ms") - F.pmod("ts_ms", F.lit(_HOUR_MS))).alias("hour_ms"), lag.alias("lag"))
    values = known.where("lag is not null").groupBy(*group, "lag").agg(F.count("*").alias("n"))
    values = values.withColumn("minute", F.expr(f"(lag - pmod(lag, {_COARSE_MS})) div {_COARSE_MS}"))

    minutes = values.groupBy(*group, "minute").agg(F.sum("n").alias("n"), F.max("lag").alias("highest"))
    whole = Window.partitionBy(*group)
    placed = minutes.select(
        *group,
        "minute",
        F.sum("n").over(whole.orderBy("minute")).alias("upto"),
        F.col("n").alias("inside"),
        F.sum("n").over(whole).alias("changes"),
        F.max("highest").over(whole).alias("max_ms"),
    )
    ranks = F.expr("array(named_struct('name', 'p50', 'rank', (changes + 1) div 2), named_struct('name', 'p95', 'rank', (95 * changes + 99) div 100))")
    wanted = placed.select("*", F.inline(ranks)).where("rank <= upto and rank > upto - inside")
    wanted = wanted.select(*group, "minute", "changes", "max_ms", "name", (F.col("rank") - F.col("upto") + F.col("inside")).alias("rank"))

    order = Window.partitionBy(*group, "name").orderBy("lag")
    near = values.join(wanted, [*group, "minute"]).withColumn("upto", F.sum("n").over(order))
    found = near.where("upto >= rank").groupBy(*group)
    return found.agg(
        F.first("changes").alias("changes"),
        F.min(F.when(F.col("name") == "p50", F.col("lag"))).alias("p50_ms"),
        F.min(F.when(F.col("name") == "p95", F.col("lag"))).alias("p95_ms"),
        F.first("max_ms").alias("max_ms"),
    ).select("table_name", F.timestamp_millis("hour_ms").alias("hour"), "changes", "p50_ms", "p95_ms", "max_ms")


def change_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lags of all five change sources per hour."""
    parts = [log_arrivals(tables.read_table(spark, data_dir, t)).withColumn("table_name", F.lit(name)) for name, t in LOGS.items()]
    parts.append(feed_arrivals(tables.read_table(spark, data_dir, tables.FEEDBACK_FEED)).withColumn("table_name", F.lit("aqi_feedback")))
    return lag_report(reduce(DataFrame.unionByName, parts))
