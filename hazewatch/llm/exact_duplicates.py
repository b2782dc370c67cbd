"""Exact duplicates found by sorting texts by their content.

Spark samples the sort keys and cuts the corpus into ranges of content, one per task; each task
sorts its range with spilling, so that equal texts end up side by side, and compares each text
with its neighbour in full. The sort key is the beginning of a text, then the checksum of all
of it, so that sampling and comparing never handle long texts that begin alike. Ranges may
also divide copies of one text by their ids: a text that a third of all rows share
is spread over many tasks, and its partial groups are put together by their few summaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazewatch.session import work_dir

_HEAD_BYTES = 24
_ROW_BITS = 33


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each text by the number of its group: the place of the first of equal neighbours."""
    last, group, row = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        content = batch.column("content")
        fresh = np.ones(batch.num_rows, dtype=bool)
        fresh[0] = last is None or last != content[0]
        fresh[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        place = (batch.column("range")[0].as_py() << _ROW_BITS) + row + np.arange(batch.num_rows)
        groups = np.maximum.accumulate(np.where(fresh, place, group))
        last, group, row = content[-1], groups[-1], row + batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("digest"), pa.array(place), pa.array(groups)], ["id", "digest", "place", "group"]
        )


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", normalised: Column | None = None, keep: str = "smallest"
) -> DataFrame:
    """Groups rows whose texts are equal, and keeps one row of each group.

    Texts are compared byte by byte after `normalised`, an expression over the columns of `docs`
    (default: the text as it is). `keep` names the row that stays: the one with the "smallest"
    or the "largest" id. Of rows that also repeat that id, exactly one stays.

    Returns one row per input row: `doc_id` (under its own name), `keep_id` (the id of the row
    that stays), `group_size`, `kept` and `text_sha256` (of the normalised text, lowercase hex).
    Other columns are ignored.

    A null text counts as empty. A null id is smaller than every other id. An empty table gives an
    empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    spark = docs.sparkSession
    content = F.coalesce((F.col(text) if normalised is None else normalised).cast("binary"), F.lit(b""))
    keyed = docs.select(F.col(doc_id).alias("id"), content.alias("content")).select(
        "id", "content", F.substring("content", 1, _HEAD_BYTES).alias("head"), F.unhex(F.sha2("content", 256)).alias("digest")
    )
    order = ["head", "digest", "id"]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = keyed.schema["id"].dataType.simpleString()
    compared = ordered.select("id", "digest", "content", F.spark_partition_id().cast("long").alias("range")).mapInArrow(
        _neighbours, f"id {kind}, digest binary, place long, group long"
    )
    # Written, since groups are read twice and the places must not change when an executor is lost.
    path = work_dir(spark, "exact_duplicates")
    compared.write.parquet(path)
    rows = spark.read.parquet(path)

    # Places ascend with the id within a text, also from range to range.
    chosen = F.min_by if keep == "smallest" else F.max_by
    end = F.min if keep == "smallest" else F.max
    parts = rows.groupBy("group", "digest").agg(
        F.count("*").alias("size"), end("place").alias("keep_place"), chosen("id", "place").alias("keep_id")
    )
    whole = parts.groupBy("digest").agg(
        F.collect_list("group").alias("groups"),
        F.sum("size").alias("group_size"),
        end("keep_place").alias("keep_place"),
        chosen("keep_id", "keep_place").alias("keep_id"),
    )
    found = rows.join(whole.withColumn("group", F.explode("groups")).drop("groups", "digest"), "group")
    return found.select(
        F.col("id").alias(doc_id),
        "keep_id",
        "group_size",
        (F.col("place") == F.col("keep_place")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
