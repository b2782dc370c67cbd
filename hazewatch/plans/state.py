"""Current tables rebuilt from the snapshot and the change logs.

"Current measurements" are the snapshot rows, standing at the snapshot's log position,
continued by the measurement changes above that position in ``seq`` order. Changes at or
below the position are already in the snapshot; repeated records and rows count once;
an older update arriving after a delete does not revive the key. Most jobs start here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.operators.changelog import current_rows, latest_by_key, signed_images
from hazewatch.schemas import BAND, DISTRICT, GRID_AREA, MEASUREMENT
from hazewatch.sources import tables
from hazewatch.sources.snapshot import snapshot_position_column

MEASUREMENT_KEY = MEASUREMENT.key
_MEDIAN_RANGES = 4096


def _with_key(columns: Sequence[str] | None, key: Sequence[str], all_columns: Sequence[str]) -> list[str]:
    wanted = list(all_columns) if columns is None else list(columns)
    return list(key) + [c for c in all_columns if c in wanted and c not in key]


def measurement_images(
    snapshot: DataFrame,
    changes: DataFrame,
    columns: Sequence[str] | None = None,
    upto: int | Column | None = None,
) -> DataFrame:
    """Signed images of the snapshot (at its position) and of the later changes.

    Columns: ``seq, weight`` and the requested measurement columns (key always).
    ``upto`` keeps only changes with ``seq <= upto``.
    """
    cols = _with_key(columns, MEASUREMENT_KEY, MEASUREMENT.columns)
    snap = snapshot.select(F.col("snapshot_pos").alias("seq"), F.lit(1).alias("weight"), *cols)
    later = changes.where(F.col("seq") > snapshot_position_column(snapshot))
    if upto is not None:
        later = later.where(F.col("seq") <= F.lit(upto))
    return snap.unionByName(signed_images(later, cols, carry=("seq",)))


def current_measurements(
    snapshot: DataFrame,
    changes: DataFrame,
    columns: Sequence[str] | None = None,
    upto: int | Column | None = None,
) -> DataFrame:
    """One row per current measurement: the requested columns plus ``last_seq``.

    Only the requested columns travel through the shuffle.
    """
    latest = latest_by_key(measurement_images(snapshot, changes, columns, upto), MEASUREMENT_KEY)
    cols = _with_key(columns, MEASUREMENT_KEY, MEASUREMENT.columns)
    return latest.where(F.col("weight") > 0).select(*cols, F.col("seq").alias("last_seq"))


def measurement_state(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Current measurements plus delete markers for keys removed above the snapshot.

    Columns: the 18 measurement columns, ``deleted`` and ``last_seq`` (the deciding
    change, or the snapshot position for untouched rows). A marker keeps its key and
    position with all other columns null, so a stale update below it stays ignored.
    """
    latest = latest_by_key(measurement_images(snapshot, changes), MEASUREMENT_KEY)
    deleted = F.col("weight") < 0
    return latest.select(
        *MEASUREMENT_KEY,
        *[F.when(~deleted, F.col(c)).alias(c) for c in MEASUREMENT.value_columns],
        deleted.alias("deleted"),
        F.col("seq").alias("last_seq"),
    )


def current_from_log(changes: DataFrame, spec, upto: int | Column | None = None) -> DataFrame:
    """Current rows of a keyed change log (all of it, or up to ``upto``) in declared order."""
    log = changes if upto is None else changes.where(F.col("seq") <= F.lit(upto))
    rows = current_rows(signed_images(log, spec.columns), spec.key)
    return rows.select(*spec.columns)


def load_measurement_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The snapshot and the change log, read with the declared measurement schema."""
    return (
        tables.read_table(spark, data_dir, tables.STATISTICS_SNAPSHOT),
        tables.read_table(spark, data_dir, tables.STATISTICS_CHANGES),
    )


def load_current_measurements(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None, upto: int | Column | None = None
) -> DataFrame:
    snapshot, changes = load_measurement_inputs(spark, data_dir)
    return current_measurements(snapshot, changes, columns, upto)


def load_current_bands(spark: SparkSession, data_dir: str, upto: int | Column | None = None) -> DataFrame:
    return current_from_log(tables.read_table(spark, data_dir, tables.AQI_LEVEL_CHANGES), BAND, upto)


def load_current_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_from_log(tables.read_table(spark, data_dir, tables.DISTRICT_CHANGES), DISTRICT)


def load_current_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_from_log(tables.read_table(spark, data_dir, tables.GRID_AREA_CHANGES), GRID_AREA)


def median_seq(changes: DataFrame) -> Column:
    """Median log position of a change log: exactly the lower middle value, null for an empty log.

    Rows are counted per range of positions, then again inside the range that holds the
    middle row, until that range is a single position. No task sees more than the counts.
    """
    low, high, rows = changes.agg(F.min("seq"), F.max("seq"), F.count("seq")).first()
    place = (rows + 1) // 2
    while rows and low < high:
        width = (high - low) // _MEDIAN_RANGES + 1
        inside = changes.where(F.col("seq").between(low, high))
        part = F.expr(f"(seq - {low}) div {width}").alias("part")
        for number, count in sorted(inside.groupBy(part).agg(F.count("*")).collect()):
            if place <= count:
                break
            place -= count
        low, high = low + number * width, min(high, low + (number + 1) * width - 1)
    return F.lit(low).cast("long")
