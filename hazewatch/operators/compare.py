"""Finding the few rows in which two large tables differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that share one digest. Rows of a range are compared one by one only if its digests differ.
ROWS_PER_RANGE = 1000


def row_digests(columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row, in which a null differs from every value."""
    # The hash functions skip nulls, so that which columns are null is hashed as well.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns) for seed in (1, 2)]


def content_digest(columns: Sequence[str]) -> list[Column]:
    """Aggregates that are equal for equal sets of rows, in any order: row count and joined digests."""
    first, second = row_digests(columns)
    return [F.count("*").alias("rows"), F.bit_xor(first).alias("digest_1"), F.bit_xor(second).alias("digest_2")]


def differing_rows(old: DataFrame, new: DataFrame, key: Sequence[str], values: Sequence[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Rows in which ``old`` differs from ``new``: key, ``fault`` and the values of ``new``.

    ``fault`` is ``missing`` (only in ``new``), ``outdated`` (a value differs, nulls included) or
    ``surplus`` (only in ``old``, values null). Keys must be non-null and unique in each table.

    Both tables are reduced to digests of small ranges of the hashed key. Only rows of ranges whose
    digests differ are shuffled and compared, so that two nearly equal tables cost one pass each.
    """
    columns = [*key, *values]
    ranges = max(old.count() // rows_per_range, 1)
    part = F.pmod(F.xxhash64(*key), F.lit(ranges)).alias("_range")
    sides = [df.select(part, *columns) for df in (old, new)]
    digests = [side.groupBy("_range").agg(F.struct(*content_digest(columns)).alias(name)) for side, name in zip(sides, ("_a", "_b"))]
    unequal = digests[0].join(digests[1], "_range", "full_outer").where(~F.col("_a").eqNullSafe(F.col("_b"))).select("_range")
    left, right = [
        side.join(unequal, "_range", "left_semi").select(*key, F.struct(*values, F.lit(1)).alias(name))
        for side, name in zip(sides, ("_old", "_new"))
    ]
    both = left.join(right, list(key), "full_outer")
    fault = (
        F.when(F.col("_old").isNull(), "missing")
        .when(F.col("_new").isNull(), "surplus")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "outdated")
    )
    return both.select(*key, fault.alias("fault"), *[F.col("_new").getField(v).alias(v) for v in values]).where(F.col("fault").isNotNull())
