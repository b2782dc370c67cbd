"""Packs tokenised documents into training sequences of one length, with little padding.

Packing works on the histogram of piece lengths, so its cost does not depend on the number
of documents. Lengths are placed from the longest to the shortest, each into the emptiest
sequences that still have room; all sequences filled alike are handled as one pattern with
a count. The plan says which ranks of each length go to which sequences, and documents join
it by their rank among the pieces of the same length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazewatch import session
from hazewatch.llm.bpe import encoder, parts


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, pieces, first sequence, offset).

    Pieces of a rank from `first rank` on go to the sequences from `first sequence` on, one
    each, at `offset`. The list's size depends on `capacity`, not on how many pieces there are.
    """
    plan = []
    patterns: list[tuple[int, int, int]] = []  # tokens held, first sequence, sequences; the emptiest first
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if not patterns or patterns[0][0] + length > capacity:
                fresh = -(-left // (capacity // length))
                heapq.heappush(patterns, (0, sequences, fresh))
                sequences += fresh
            held, first, count = heapq.heappop(patterns)
            used = min(left, count)
            plan.append((length, rank, used, first, held))
            rank, left = rank + used, left - used
            heapq.heappush(patterns, (held + length, first, used))
            if used < count:
                heapq.heappush(patterns, (held, first + used, count - used))
    return plan


def tokenised_pieces(docs: DataFrame, vocabulary: str, doc_id: str, text: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids with `end_id` after them, cut after each `capacity` ids."""
    kind = docs.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(vocabulary)
        for batch in batches:
            for low, texts in parts(batch.column(1)):
                rows = []
                for row, ids in enumerate(tool.encode(texts), low):
                    ids += end
                    for at in range(0, len(ids), 4 * capacity):
                        piece = ids[at : at + 4 * capacity]
                        rows.append((row, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                columns = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(columns[0])), *map(pa.array, columns[1:])], ["id", *_PIECE])

    picked = docs.select(docs[doc_id].alias("id"), docs[text].cast("string").alias("text"))
    return picked.mapInArrow(tokenise, f"id {kind}, " + ", ".join(f"{name} long" for name in _PIECE))


_PIECE = ("start", "length", "ids_crc32", "doc_tokens")


def pack_documents(
    docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """Packs the tokens of all documents into sequences of at most `capacity`.

    Each document is its ids and then `end_id`. Documents that are longer than a sequence are
    cut after every `capacity` ids; others stay whole. Returns one row per piece: `doc_id`
    (under its own name), `start` (ids of its document before it), `length`, `ids_crc32` (of its
    little-endian 32-bit ids), `doc_tokens`, `sequence_id` and `offset` (place in the sequence,
    without gaps from 0). Other columns are ignored.

    Null and empty texts are a piece of one id. Rows that repeat an id are packed each. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = f"{session.work_dir(spark, 'packing')}/pieces"
    bins = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = tokenised_pieces(docs, vocabulary, doc_id, text, capacity, end_id)
    pieces.withColumn("bin", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(bins))).write.parquet(path)
    pieces = spark.read.parquet(path)

    # Ranks within a length: places in small bins, and the counts of the bins before.
    counts = pieces.groupBy("length", "bin").count()
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    in_bin = Window.partitionBy("length", "bin").orderBy("id", "start", "ids_crc32")
    ranked = pieces.withColumn("place", F.row_number().over(in_bin) - 1).join(firsts, ["length", "bin"])

    plan = spark.createDataFrame(
        packing_plan(histogram, capacity),
        "planned_length long, first_rank long, pieces long, first_sequence long, offset long",
    )
    rank = F.col("first") + F.col("place")
    here = (F.col("length") == F.col("planned_length")) & (rank >= F.col("first_rank")) & (rank < F.col("first_rank") + F.col("pieces"))
    # The plan's size is bounded by the capacity.
    return ranked.join(F.broadcast(plan), here).select(
        F.col("id").alias(doc_id), *_PIECE, (F.col("first_sequence") + rank - F.col("first_rank")).alias("sequence_id"), "offset"
    )
