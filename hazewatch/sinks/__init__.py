"""Shaping results for the tables and indexes they are written to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazewatch.session import committed_versions, shared_root, write_version


def index_dir(df: DataFrame, name: str) -> str:
    """Folder of the named document index under the shared checkpoint folder."""
    return f"{shared_root(df.sparkSession)}/hazewatch/indexes/{name}"


def publish_index(df: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Replace the documents of index ``name`` with ``df`` and return what was written.

    The documents are written as a new committed version of the index folder: readers
    taking the newest version see every upsert and every removed key at once, and a
    failed run leaves the previous version in place.
    """
    path = write_version(df, target or index_dir(df, name))
    return df.sparkSession.read.parquet(path)


def append_new(df: DataFrame, key: Sequence[str], target: str) -> None:
    """Add the rows of ``df`` whose key the append-only table at ``target`` does not hold yet.

    Every call adds a folder of its own, so rows that are already there are never
    rewritten, and repeating a call adds nothing. Keys may hold nulls.
    """
    stored = read_appended(df.sparkSession, target)
    if stored is not None:
        known = stored.select(*[F.col(c).alias(f"_k_{c}") for c in key])
        same = F.lit(True)
        for c in key:
            same = same & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        df = df.join(known, same, "left_anti")
    if not df.isEmpty():
        write_version(df, target)


def read_appended(spark: SparkSession, target: str) -> DataFrame | None:
    """All rows of an append-only table, or null if nothing was ever added."""
    paths = [path for _, path in committed_versions(spark, target, "v=")]
    return spark.read.parquet(*paths) if paths else None


def insert_into(df: DataFrame, target: T.StructType) -> DataFrame:
    """Assign ``df``'s columns to the target's columns by position, casting each.

    This is how an ``INSERT INTO sink SELECT ...`` maps a query onto a declared sink:
    names come from the sink, types are cast (an impossible cast fails the job), and a
    column count that differs is an error.
    """
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{len(df.columns)} columns for a sink of {len(target.fields)}")
    return df.select(
        *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, target.fields)]
    )
