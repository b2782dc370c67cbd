"""Histories of validity: each state that a row had, and from when to when it was valid.

A change log says when a row changed. For audits, and to judge a record by the rules of its
own time, the log is turned into versions: an image is valid from the change that set it to
the next change of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.operators.changelog import signed_images
from hazewatch.operators.ranges import range_join
from hazewatch.operators.running import previous_values
from hazewatch.plans import state
from hazewatch.schemas import BAND, MEASUREMENT, TableSpec
from hazewatch.session import shared_root, write_version
from hazewatch.sources import tables
from hazewatch.sources.snapshot import BEFORE_ANY_POSITION, snapshot_position_column

_AFTER_CHANGES = 2


def row_versions(changes: DataFrame, spec: TableSpec, columns: list[str] | None = None, snapshot: DataFrame | None = None) -> DataFrame:
    """Every version of every row: key, ``columns``, ``from_seq``, ``from_ms``, ``to_seq`` and ``to_ms``.

    A change ends the open version of each key in its images, and its after image opens a new one.
    ``from_*`` are null if the version was open before the log began, ``to_*`` while it is open.

    What was open before the log: the before image of a key's first change, or the after image if
    that change only read the row (op ``r``). With a ``snapshot``, only before images of changes that it
    contains count; a key first changed later, or never, starts with its row of the snapshot.
    """
    key = list(spec.key)
    values = [c for c in spec.columns if c not in key and (columns is None or c in columns)]
    images = signed_images(changes, [*key, *values], carry=("seq", "ts_ms", "op"))
    events = images.groupBy(*key, "seq").agg(F.max_by(F.struct("weight", "ts_ms", *values), "weight").alias("_v"))
    opened = events.where("_v.weight > 0").select(*key, "seq", "_v.ts_ms", *[f"_v.{c}" for c in values])

    stood = (F.col("weight") < 0) | (F.col("op") == "r" if snapshot is None else F.lit(False))
    early = images.select(*key, "seq", "weight", stood.alias("stood"), *values)
    if snapshot is not None:
        rows = snapshot.select(
            *key, F.col("snapshot_pos").alias("seq"), F.lit(_AFTER_CHANGES).alias("weight"), F.lit(True).alias("stood"), *values
        )
        early = early.where(F.col("seq") <= snapshot_position_column(snapshot)).unionByName(rows)
    first = early.groupBy(*key).agg(F.min_by(F.struct("stood", *values), F.struct("seq", "weight")).alias("_v"))
    before_log = first.where("_v.stood").select(
        *key, F.lit(BEFORE_ANY_POSITION).alias("seq"), F.lit(None).cast("bigint").alias("ts_ms"), *[f"_v.{c}" for c in values]
    )

    ends = _next_changes(signed_images(changes, key, carry=("seq", "ts_ms")), key)
    versions = before_log.unionByName(opened)
    ended = versions.join(ends.withColumnsRenamed({c: f"_e_{c}" for c in [*key, "seq"]}), _same_change([*key, "seq"]), "left")
    return ended.select(
        *key,
        *values,
        F.when(F.col("seq") != BEFORE_ANY_POSITION, F.col("seq")).alias("from_seq"),
        F.col("ts_ms").alias("from_ms"),
        "to_seq",
        "to_ms",
    )


def _same_change(columns: list[str]) -> Column:
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_e_{c}"))
    return same


def _next_changes(images: DataFrame, key: list[str]) -> DataFrame:
    """For each change of a key, and for the time before its first one, the key's next change."""
    changes = images.groupBy(*key, "seq").agg(F.max("ts_ms").alias("ts_ms"))
    # Backwards, the next change is the previous one.
    scanned = previous_values(changes.withColumn("_back", F.bitwise_not("seq")), "_back", ["seq", "ts_ms"], partition_by=key)
    later = scanned.where(~F.col("_first")).select(*key, "seq", F.col("seq_prev").alias("to_seq"), F.col("ts_ms_prev").alias("to_ms"))
    first = changes.groupBy(*key).agg(F.min(F.struct("seq", "ts_ms")).alias("_f"))
    return later.unionByName(
        first.select(*key, F.lit(BEFORE_ANY_POSITION).alias("seq"), F.col("_f.seq").alias("to_seq"), F.col("_f.ts_ms").alias("to_ms"))
    )


def statistics_version_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every state of every measurement with its validity, written as the history table."""
    snapshot, changes = state.load_measurement_inputs(spark, data_dir)
    versions = row_versions(changes, MEASUREMENT, snapshot=snapshot)
    history = versions.select(
        *MEASUREMENT.columns,
        "from_seq",
        F.timestamp_millis("from_ms").alias("valid_from"),
        "to_seq",
        F.timestamp_millis("to_ms").alias("valid_to"),
    )
    return spark.read.parquet(write_version(history, table_dir or f"{shared_root(spark)}/hazewatch/tables/measurement_versions"))


def levels_then_and_now(measurements: DataFrame, band_changes: DataFrame) -> DataFrame:
    """Each measurement's level bands when it was written (``last_seq``) and today, and the edits between.

    The periods in which each band held a value are found once per distinct AQI value; each
    measurement then only picks from the few periods of its value.
    """
    bands = row_versions(band_changes, BAND, ["aqi_min", "aqi_max"])
    values = measurements.where(F.col("aqi").isNotNull()).groupBy("aqi").agg(F.lit(1).alias("_one")).drop("_one")
    held = range_join(values, bands, "aqi", "aqi_min", "aqi_max").select("aqi", "aqi_id", "from_seq", "to_seq")
    # A version that follows another of the same band without a gap changes no level.
    edges = held.select("aqi", "aqi_id", F.explode(F.array("from_seq", "to_seq")).alias("seq")).where(F.col("seq").isNotNull())
    moved = edges.groupBy("aqi", "aqi_id", "seq").agg(F.count("*").alias("n")).where("n = 1")
    edits = moved.groupBy("aqi").agg(F.sort_array(F.collect_set("seq")).alias("_edits"))
    periods = held.groupBy("aqi").agg(F.collect_list(F.struct("aqi_id", "from_seq", "to_seq")).alias("_periods"))
    per_value = periods.join(edits, "aqi", "left")

    def levels(at: str) -> Column:
        inside = F.expr(f"filter(_periods, p -> {at})")
        return F.coalesce(F.sort_array(F.transform(inside, lambda p: p["aqi_id"])), F.array().cast("array<bigint>"))

    then = "coalesce(p.from_seq <= last_seq, true) and coalesce(p.to_seq > last_seq, true)"
    return measurements.join(per_value, "aqi", "left").select(
        "id",
        "af_id",
        "aqi",
        "last_seq",
        levels(then).alias("levels_at_arrival"),
        levels("p.to_seq is null").alias("levels_now"),
        F.coalesce(F.expr("filter(_edits, s -> s > last_seq)"), F.array().cast("array<bigint>")).alias("edits"),
    )


def level_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current measurements whose levels later band edits changed, and all others, with both levels."""
    measurements = state.load_current_measurements(spark, data_dir, columns=["aqi"])
    return levels_then_and_now(measurements, tables.read_table(spark, data_dir, tables.AQI_LEVEL_CHANGES))
