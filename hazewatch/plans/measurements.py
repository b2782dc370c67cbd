"""Jobs over the measurement change log and snapshot: signed rows, latest state,
delete markers, compaction, and checks of the log's delivery and consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazewatch.functions.columns import document_id
from hazewatch.operators.changelog import key_changes, latest_by_key, signed_images
from hazewatch.plans import state
from hazewatch.schemas import MEASUREMENT
from hazewatch.session import shared_root, work_dir, write_version
from hazewatch.sources import tables
from hazewatch.sources.changelog import distinct_changes, missing_image
from hazewatch.sources.snapshot import snapshot_position, snapshot_position_column
from hazewatch.sources.snapshot import statistics_snapshot_scan as typed_snapshot

KEY = list(MEASUREMENT.key)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.STATISTICS_CHANGES)


def signed_rows(changes: DataFrame) -> DataFrame:
    """Each distinct change as a retraction of its before image (-1) and an addition of
    its after image (+1); summing weight per key or weight times a measure per group
    gives counts and totals after all changes."""
    signed = signed_images(distinct_changes(changes), MEASUREMENT.columns)
    return signed.select("seq", "op", F.col("weight").cast("int").alias("weight"), *MEASUREMENT.columns)


def statistics_signed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return signed_rows(_changes(spark, data_dir))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change log alone reduced to the latest state of every key it mentions."""
    latest = latest_by_key(signed_images(changes, MEASUREMENT.columns), KEY)
    present = F.col("weight") > 0
    return latest.select(
        *KEY,
        *[F.when(present, F.col(c)).alias(c) for c in MEASUREMENT.value_columns],
        present.alias("present"),
        F.col("seq").alias("last_seq"),
        F.col("op").alias("last_op"),
    )


def statistics_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_changes(_changes(spark, data_dir))


def delete_markers(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Keys whose deciding change above the snapshot removes them, with that position and
    the number of older records of the key that arrived after it (stale deliveries a
    sink must ignore)."""
    pos = snapshot_position(snapshot)
    later = changes if pos is None else changes.where(F.col("seq") > F.lit(pos))
    keyed = signed_images(later, KEY, carry=("seq", "ingested_at"))
    # A record that removes and re-adds the same key is an upsert of that key; repeated
    # deliveries of a record fall together here.
    per_record = keyed.groupBy(*KEY, "seq").agg(
        F.max("weight").alias("weight"), F.first("ingested_at").alias("ingested_at")
    )
    decided = latest_by_key(per_record, KEY, order=("seq",)).where(F.col("weight") < 0)
    decided = decided.select(*KEY, F.col("seq").alias("deleted_seq"), F.col("ingested_at").alias("deleted_at"))
    late = (
        per_record.join(decided, KEY)
        .where((F.col("seq") < F.col("deleted_seq")) & (F.col("ingested_at") > F.col("deleted_at")))
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("late_arrivals"))
    )
    return (
        decided.join(late, KEY, "left")
        .select(*KEY, "deleted_seq", F.coalesce("late_arrivals", F.lit(0)).cast("bigint").alias("late_arrivals"))
    )


def statistics_delete_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot, changes = state.load_measurement_inputs(spark, data_dir)
    return delete_markers(snapshot, changes)


def compact_statistics_state(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rewrite the stored measurement state as one table of current rows and delete markers.

    The new version replaces the old one atomically (readers see either), and markers are
    kept so a late stale update stays ignored after compaction.
    """
    snapshot, changes = state.load_measurement_inputs(spark, data_dir)
    compacted = state.measurement_state(snapshot, changes)
    target = table_dir or f"{shared_root(spark)}/hazewatch/tables/measurement_state"
    return spark.read.parquet(write_version(compacted, target))


def replay_tail(compacted: DataFrame, tail: DataFrame) -> DataFrame:
    """Current measurements from a compacted state and later-arriving changes alone.

    A change decides a key only if its position is above the one stored for the key, be
    that of a row or of a delete marker; so the order of ``tail`` does not matter, and a
    stale update cannot revive a removed key. ``replayed`` marks rows that the tail set.
    """
    columns = MEASUREMENT.value_columns
    stored = compacted.select(
        *KEY, F.col("last_seq").alias("seq"), F.when(F.col("deleted"), -1).otherwise(1).alias("weight"), F.lit(True).alias("stored"), *columns
    )
    later = signed_images(tail, MEASUREMENT.columns, carry=("seq",)).withColumn("stored", F.lit(False))
    latest = latest_by_key(stored.unionByName(later), KEY, order=("seq", "weight", "stored"))
    return latest.where(F.col("weight") > 0).select(
        *MEASUREMENT.columns, F.col("seq").alias("last_seq"), (~F.col("stored")).alias("replayed")
    )


def statistics_compaction_replay(
    spark: SparkSession, data_dir: str, cut: str = "2026-03-20T00:00:00Z", table_dir: str | None = None
) -> DataFrame:
    """Compact what arrived before ``cut``, then rebuild the current table from that and the rest.

    The result equals the current table of the full history, whatever the cut.
    """
    snapshot, changes = state.load_measurement_inputs(spark, data_dir)
    early = F.col("ingested_at") < F.lit(cut).cast("timestamp")
    target = table_dir or work_dir(spark, "compaction_replay")
    compacted = spark.read.parquet(write_version(state.measurement_state(snapshot, changes.where(early)), target))
    tail = changes.where(~early & (F.col("seq") > snapshot_position_column(snapshot)))
    return replay_tail(compacted, tail)


def statistics_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    moved = key_changes(_changes(spark, data_dir), KEY)
    # Repeated deliveries are dropped once only the keys are left.
    return moved.select(
        "seq",
        F.col("before.id").alias("old_id"),
        F.col("before.af_id").alias("old_af_id"),
        F.col("after.id").alias("new_id"),
        F.col("after.af_id").alias("new_af_id"),
    ).dropDuplicates(["seq"]).select(
        "*",
        document_id("old_id", "old_af_id").alias("old_doc_id"),
        document_id("new_id", "new_af_id").alias("new_doc_id"),
    )


# Arrival-time slice used to split one key's records across tasks: one minute.
ARRIVAL_SLICE_US = 60_000_000


def late_changes(changes: DataFrame) -> DataFrame:
    """Records that arrived after a later record (higher seq) of the same key.

    For each record, the highest seq among the key's strictly earlier arrivals names the
    record that overtook it, when above the record's own seq. So that a key with a huge
    number of records is not ordered in one task, arrivals are cut into one-minute
    slices: a map-side-combined aggregate gives each slice's highest record, a running
    maximum over a key's slices (one row per slice) carries everything that arrived in
    earlier slices, and a running maximum inside each (key, slice) covers the rest.
    """
    keyed = (
        signed_images(changes, KEY, carry=("seq", "op", "ingested_at"))
        .select("seq", "op", *KEY, F.unix_micros("ingested_at").alias("_arrived"))
        .dropDuplicates(["seq", *KEY])
        .withColumn("_slice", F.floor(F.col("_arrived") / F.lit(ARRIVAL_SLICE_US)))
    )
    record = F.struct("seq", "_arrived")
    slices = keyed.groupBy(*KEY, "_slice").agg(F.max_by(record, F.col("seq")).alias("_top"))
    earlier_slices = Window.partitionBy(*KEY).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*KEY, "_slice", F.max_by("_top", F.col("_top.seq")).over(earlier_slices).alias("_carried"))
    earlier_in_slice = Window.partitionBy(*KEY, "_slice").orderBy("_arrived").rangeBetween(Window.unboundedPreceding, -1)
    inside = keyed.withColumn("_inside", F.max_by(record, F.col("seq")).over(earlier_in_slice))
    both = inside.join(carried, [*KEY, "_slice"])
    ahead = (
        F.when(F.col("_carried").isNull(), F.col("_inside"))
        .when(F.col("_inside").isNull(), F.col("_carried"))
        .when(F.col("_inside.seq") >= F.col("_carried.seq"), F.col("_inside"))
        .otherwise(F.col("_carried"))
    )
    found = both.withColumn("_ahead", ahead)
    return found.where(F.col("_ahead.seq") > F.col("seq")).select(
        "seq",
        "op",
        *KEY,
        F.col("_ahead.seq").alias("overtaken_by"),
        (F.col("_arrived") - F.col("_ahead._arrived")).alias("lag_us"),
    )


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_changes(_changes(spark, data_dir))


def _record_variants(changes: DataFrame, positions: DataFrame) -> DataFrame:
    """Number of different records (``variants``) at each of the few given positions.

    Only records of these positions are compared in full; copies collapse before the shuffle.
    """
    named = changes.join(positions.select("seq"), "seq", "left_semi")
    return named.select("seq", F.struct(*changes.columns).alias("_record")).distinct().groupBy("seq").agg(F.count("*").alias("variants"))


def duplicate_changes(changes: DataFrame) -> DataFrame:
    """Log positions delivered more than once, and whether every copy is identical."""
    repeated = changes.groupBy("seq").agg(
        F.count("*").alias("copies"), F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at")
    ).where("copies >= 2")
    found = repeated.join(_record_variants(changes, repeated), "seq")
    return found.select("seq", "copies", (F.col("variants") == 1).alias("identical"), "first_ingested_at", "last_ingested_at")


def duplicate_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_changes(_changes(spark, data_dir))


def validate_changes(changes: DataFrame) -> DataFrame:
    """Log positions whose records break the envelope's rules, with the first rule broken:
    an unknown operation, a missing image, a null key in an image, or two different
    records at one position."""
    op, before, after = F.col("op"), F.col("before"), F.col("after")
    bad_op = ~op.isin("c", "u", "d", "r") | op.isNull()
    no_image = missing_image(op, before, after)
    null_key = (before.isNotNull() & (F.col("before.id").isNull() | F.col("before.af_id").isNull())) | (
        after.isNotNull() & (F.col("after.id").isNull() | F.col("after.af_id").isNull())
    )
    per_seq = changes.groupBy("seq").agg(
        F.max(bad_op.cast("int")).alias("bad_op"),
        F.max(F.coalesce(no_image, F.lit(False)).cast("int")).alias("missing_image"),
        F.max(null_key.cast("int")).alias("null_key"),
        F.count("*").alias("copies"),
    )
    variants = _record_variants(changes, per_seq.where("copies > 1"))
    reason = (
        F.when(F.col("bad_op") == 1, "bad_op")
        .when(F.col("missing_image") == 1, "missing_image")
        .when(F.col("null_key") == 1, "null_key")
        .when(F.col("variants") > 1, "conflict")
    )
    return per_seq.join(variants, "seq", "left").select("seq", reason.alias("reason")).where(F.col("reason").isNotNull())


def passing_changes(changes: DataFrame, failures: DataFrame) -> DataFrame:
    """The records of positions that broke no rule, for the jobs downstream."""
    return changes.join(failures.select("seq"), "seq", "left_anti")


def statistics_changes_validate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report the positions that break the log's rules, write their records to a
    quarantine table, and pass the rest on as a table of valid changes."""
    changes = _changes(spark, data_dir)
    target = out_dir or work_dir(spark, "statistics_quarantine")
    report = spark.read.parquet(write_version(validate_changes(changes), f"{target}/report"))
    quarantined = changes.join(report, "seq")
    write_version(quarantined, f"{target}/records")
    write_version(passing_changes(changes, report), f"{target}/valid")
    return report


def statistics_snapshot_scan(spark: SparkSession, data_dir: str, view_name: str = "statistics") -> DataFrame:
    """The snapshot under the declared schema and key, registered as ``view_name`` if free."""
    return typed_snapshot(tables.read_table(spark, data_dir, tables.STATISTICS_SNAPSHOT), view_name=view_name)


def snapshot_then_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Current measurements with the position of the change that set each row."""
    return state.current_measurements(snapshot, changes)


def statistics_snapshot_then_changes(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write the current measurement table and the last applied position for the next run."""
    snapshot, changes = state.load_measurement_inputs(spark, data_dir)
    target = table_dir or work_dir(spark, "statistics_current")
    path = write_version(snapshot_then_changes(snapshot, changes), f"{target}/table")
    written = spark.read.parquet(path)
    # Deletes count too, though they leave no row.
    applied = state.measurement_images(snapshot, changes, columns=[])
    applied.agg(F.max("seq").alias("applied_seq")).write.mode("overwrite").json(f"{target}/progress")
    return written


def snapshot_log_consistency(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare the snapshot with the change log up to its position, key by key."""
    pos = snapshot_position(snapshot)
    upto = changes if pos is None else changes.where(F.col("seq") <= F.lit(pos))
    decided = latest_by_key(signed_images(upto, MEASUREMENT.columns), KEY)
    snap = snapshot.dropDuplicates(KEY).select(
        *KEY, F.lit(True).alias("_in_snapshot"), *[F.col(c).alias(f"_s_{c}") for c in MEASUREMENT.value_columns]
    )
    joined = decided.join(snap, KEY, "left")
    same = F.lit(True)
    for c in MEASUREMENT.value_columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    in_snap = F.coalesce(F.col("_in_snapshot"), F.lit(False))
    consistent = F.when(F.col("weight") > 0, in_snap & same).otherwise(~in_snap)
    checked = joined.agg(
        F.count(F.lit(1)).alias("checked_keys"),
        F.sum((~consistent).cast("bigint")).alias("mismatched_keys"),
    )
    log_start = changes.agg(F.min("seq").alias("s")).scalar()
    return checked.select(
        F.lit(pos).cast("bigint").alias("snapshot_pos"),
        log_start.alias("log_start_seq"),
        (log_start > F.lit(pos)).alias("gap"),
        F.col("checked_keys").cast("bigint").alias("checked_keys"),
        F.coalesce(F.col("mismatched_keys"), F.lit(0)).cast("bigint").alias("mismatched_keys"),
    )


def snapshot_log_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot, changes = state.load_measurement_inputs(spark, data_dir)
    return snapshot_log_consistency(snapshot, changes)


def aqi_levels_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.load_current_bands(spark, data_dir)


def districts_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.load_current_districts(spark, data_dir)


def grid_areas_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.load_current_areas(spark, data_dir)
