"""Changelog operators: signed images and the latest state per key.

A change becomes signed rows: its before image with weight -1 (a retraction) and its
after image with weight +1 (an addition). Per key, the image with the highest
``(seq, weight)`` decides: weight +1 means the key is present with that image, -1 means
it was removed. Ordering by weight second makes an update that keeps its key an
upsert, while an update that changes the key removes the old key and sets the new one.

The reduction is a ``max_by`` aggregation, not a window: Spark combines it map-side,
so a key with a huge number of changes never lands whole in one task, and repeated
deliveries of a change collapse before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ("seq", "weight")


def _image(side: str, weight: int, columns: Sequence[str]) -> Column:
    return F.when(
        F.col(side).isNotNull(),
        F.struct(
            F.lit(weight).alias("weight"),
            *[F.col(side).getField(c).alias(c) for c in columns],
        ),
    )


def signed_images(
    changes: DataFrame, columns: Sequence[str], carry: Sequence[str | Column] = ("seq", "op")
) -> DataFrame:
    """Expand changes to one row per non-null image: ``carry..., weight, columns...``.

    Only ``columns`` of the images are read, so a job that needs three fields of an
    18-field image scans three nested Parquet columns.
    """
    # The images are built before the generator: Spark prunes nested columns only there.
    built = changes.select(*carry, _image("before", -1, columns).alias("_old"), _image("after", 1, columns).alias("_new"))
    images = F.filter(F.array("_old", "_new"), lambda x: x.isNotNull())
    return built.select(*[F.col(f"`{c}`") for c in built.columns[:-2]], F.inline(images))


def latest_by_key(
    signed: DataFrame, key: Sequence[str], order: Sequence[str] = ORDER
) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple (all other columns kept)."""
    values = [c for c in signed.columns if c not in key]
    reduced = signed.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_latest")
    )
    return reduced.select(*key, "_latest.*")


def current_rows(signed: DataFrame, key: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """Keys whose latest image is an addition, with that image; ``weight`` dropped."""
    return latest_by_key(signed, key, order).where(F.col("weight") > 0).drop("weight")


def key_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Updates whose before and after images carry different keys."""
    differs = None
    for k in key:
        d = ~F.col(f"before.{k}").eqNullSafe(F.col(f"after.{k}"))
        differs = d if differs is None else differs | d
    return changes.where(
        (F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull() & differs
    )
