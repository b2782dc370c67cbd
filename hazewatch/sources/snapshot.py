"""The bulk snapshot of the measurement table and typed table scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.schemas import MEASUREMENT, TableSpec


def typed_table_scan(
    df: DataFrame,
    spec: TableSpec,
    extra: tuple[str, ...] = (),
    view_name: str | None = None,
) -> DataFrame:
    """Expose ``df`` under the declared schema and key of ``spec``.

    Columns are cast to their declared types in declared order (an impossible cast fails
    the job), rows with a null key column are dropped because the key is declared
    non-null, and rows read twice appear once. With ``view_name`` the result is
    registered as a temporary view only if that name is still free.
    """
    typed = df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields],
        *extra,
    )
    for k in spec.key:
        typed = typed.where(F.col(k).isNotNull())
    typed = typed.dropDuplicates(list(spec.key))
    if view_name is not None:
        spark = df.sparkSession
        if not spark.catalog.tableExists(view_name):
            typed.createTempView(view_name)
    return typed


def statistics_snapshot_scan(snapshot: DataFrame, view_name: str | None = None) -> DataFrame:
    """The measurement snapshot as a typed source with its log position."""
    return typed_table_scan(
        snapshot, MEASUREMENT, extra=(F.col("snapshot_pos").cast("bigint").alias("snapshot_pos"),),
        view_name=view_name,
    )


# Position below every log position, standing in for an empty snapshot's position.
BEFORE_ANY_POSITION = -(2**63)


def snapshot_position_column(snapshot: DataFrame) -> Column:
    """The snapshot's log position as a scalar subquery.

    It stays lazy (no job when the plan is built) and still reaches the Parquet scan of
    the change log as a pushed filter. An empty snapshot stands before every position.
    """
    return snapshot.agg(F.coalesce(F.max("snapshot_pos"), F.lit(BEFORE_ANY_POSITION)).alias("p")).scalar()


def snapshot_position(snapshot: DataFrame) -> int | None:
    """The log position the snapshot is consistent with (one scalar, read from one column)."""
    row = snapshot.agg(F.max("snapshot_pos").alias("p")).first()
    return None if row is None else row["p"]


def jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    snapshot_pos: int | None = None,
) -> DataFrame:
    """Read a live table in parallel key ranges, as the change capture's initial snapshot.

    Each of ``num_partitions`` tasks reads one stride of ``partition_column`` between the
    bounds (rows outside them land in the first and last stride), so the read scales with
    the executors instead of one connection. Columns are cast to the declared measurement
    schema; ``snapshot_pos`` tags the rows with the log position the read is consistent
    with, from which the change log continues.
    """
    raw = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    cols = {c.lower(): c for c in raw.columns}
    typed = raw.select(
        *[F.col(cols[f.name.lower()]).cast(f.dataType).alias(f.name) for f in MEASUREMENT.schema.fields]
    )
    return typed.withColumn("snapshot_pos", F.lit(snapshot_pos).cast("bigint"))
