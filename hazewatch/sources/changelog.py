"""Typed change logs: the envelope of seq, op, before and after images.

A change log holds one record per change of a keyed table, ordered by ``seq`` (the log
position). Records may be delivered more than once and out of order; every operator here
orders by ``seq``, never by arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazewatch.schemas import TableSpec


def typed_changes(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast a change log to the declared envelope of ``spec``; fails on impossible casts."""
    return raw.select(
        F.col("seq").cast("bigint").alias("seq"),
        F.col("op").cast("string").alias("op"),
        F.col("ts_ms").cast("bigint").alias("ts_ms"),
        F.col("source"),
        F.col("before").cast(spec.schema).alias("before"),
        F.col("after").cast(spec.schema).alias("after"),
        F.col("ingested_at"),
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One record per log position.

    Records equal in ``seq`` are copies of one change, so deduplicating on ``seq`` is an
    aggregation with a map-side combine: a position delivered many times never gathers
    in one task.
    """
    return changes.dropDuplicates(["seq"])


def select_source_table(changes: DataFrame, database: str, table: str) -> DataFrame:
    """Keep one table's changes from a server-wide log, by exact database and table name."""
    return changes.where(
        (F.col("source.db") == F.lit(database)) & (F.col("source.table") == F.lit(table))
    )


def missing_image(op: Column, before: Column, after: Column) -> Column:
    """True when a change lacks an image its operation needs."""
    return (op.isin("c", "r", "u") & after.isNull()) | (op.isin("u", "d") & before.isNull())
