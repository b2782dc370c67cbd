"""Corpus-wide questions about hashed content, asked and answered in packed form.

A corpus is dealt into slices of a few megabytes by a hash of the document's id. A slice
sends the distinct keys of its content as packed arrays, one per bucket of the key space;
each bucket compares the slices' keys and answers with one bit per key. Copies inside a
slice are merged before the shuffle, so content that a third of all documents share
reaches a bucket once per slice, and a key costs a few bytes where a row would cost dozens.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUESTIONS = "bucket long, slice int, keys binary, extra binary"
ANSWERS = "slice int, bucket long, bits binary"


@dataclass(frozen=True)
class Layout:
    """Numbers of slices and of buckets; both follow the size of the corpus."""

    slices: int
    buckets: int


def layout(docs: DataFrame, text: str, slice_bytes: int) -> Layout:
    """Counts the bytes of all texts and derives how many slices and buckets they need."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return Layout(max(math.ceil(total / slice_bytes), least), max(math.ceil(total / slice_bytes / 2), min(least, 64)))


def sliced(docs: DataFrame, plan: Layout, doc_id: str, text: str, carry: Sequence[str]) -> DataFrame:
    """Columns slice, id, text and the carried ones as a struct `rest`."""
    rest = F.struct(*[F.col(name) for name in carry]) if carry else F.lit(None).cast("struct<none:int>")
    # Cast to its own type with nulls allowed everywhere, which is how Python functions declare their results.
    rest = rest.cast(docs.select(rest.alias("rest")).schema["rest"].dataType.simpleString())
    spread = F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.col(text)))
    return docs.select(
        F.pmod(spread, F.lit(plan.slices)).cast("int").alias("slice"),
        F.col(doc_id).alias("id"),
        F.col(text).cast("binary").alias("text"),
        rest.alias("rest"),
    )


def with_carried(result: DataFrame, doc_id: str, own: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """The id, the result's `own` columns and the carried ones; those with a name already taken end in `_carried`."""
    taken = {name.lower() for name in (doc_id, *own)}
    names = [f"{name}_carried" if name.lower() in taken else name for name in carry]
    return result.select(F.col("id").alias(doc_id), *own, *[result["rest"][name].alias(shown) for name, shown in zip(carry, names)])


def in_order(table: pa.Table) -> pa.Table:
    """Rows by id (nulls first), then text: the order of arrival must not matter."""
    return table.sort_by([("id", "ascending"), ("text", "ascending")]) if table.num_rows > 1 else table


def slice_number(table: pa.Table) -> int:
    return table.column("slice")[0].as_py()


def packed_questions(number: int, buckets: np.ndarray, keys: np.ndarray, extra: np.ndarray | None = None) -> pa.Table:
    """One row per bucket; `buckets` ascends."""
    cuts = np.flatnonzero(np.append(True, np.diff(buckets) > 0)[: len(buckets)])
    ends = np.append(cuts[1:], len(buckets))
    return pa.table(
        {
            "bucket": pa.array(buckets[cuts].astype(np.int64)),
            "slice": pa.array(np.full(len(cuts), number, np.int32)),
            "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            "extra": pa.array([b"" if extra is None else extra[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        }
    )


def packed_answers(table: pa.Table, bits: Sequence[np.ndarray]) -> pa.Table:
    """One row per question row, with one bit for each of its keys."""
    return pa.table(
        {
            "slice": table.column("slice"),
            "bucket": table.column("bucket"),
            "bits": pa.array([np.packbits(x).tobytes() for x in bits], pa.binary()),
        }
    )


def unpacked_answers(answers: pa.Table, buckets: np.ndarray, plane: int = 0) -> np.ndarray:
    """The bits in the order in which the slice sent its keys; `plane` picks one of several answers on end."""
    out = np.zeros(len(buckets), dtype=bool)
    for bucket, bits in zip(answers.column("bucket").to_pylist(), answers.column("bits").to_pylist()):
        low, high = np.searchsorted(buckets, [bucket, bucket + 1])
        begin = plane * ((high - low + 7) // 8)
        out[low:high] = np.unpackbits(np.frombuffer(bits, np.uint8)[begin:], count=high - low)
    return out


class Fingerprints:
    """Distinct keys of one slice with a flag each, and how positions map to them.

    The lowest bits of a hash are not compared. The others are enough for a first filter:
    two contents that share them only cause a needless closer look. Every slice leaves out
    the same bits, whatever its size, so that equal content has equal keys everywhere.
    """

    _UNUSED_BITS = 21

    def __init__(self, hashes: np.ndarray, flags: np.ndarray, buckets: int):
        bits = np.uint64(self._UNUSED_BITS)
        both = hashes >> bits
        if len(hashes) <= 1 << self._UNUSED_BITS:
            # Sorting hash and position as one number is several times faster than sorting positions by hash.
            both <<= bits
            both |= np.arange(len(hashes), dtype=np.uint64)
            both.sort()
            self.places = (both & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            both >>= bits
        else:
            self.places = np.argsort(both, kind="stable")
            both = both[self.places]
        fresh = np.ones(len(both), dtype=bool)
        fresh[1:] = both[1:] != both[:-1]
        heads = np.flatnonzero(fresh)
        self.group = np.cumsum(fresh) - 1
        keys = both[heads] << bits
        self.flags = np.logical_or.reduceat(flags[self.places], heads) if len(heads) else np.zeros(0, bool)
        self.counts = np.diff(np.append(heads, len(both)))
        self.repeated = self.counts > 1
        self.buckets = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        self.keys = (keys >> np.uint64(20)).astype(np.uint32) >> np.uint32(1) | self.flags.astype(np.uint32) << np.uint32(31)

    def at_places(self, marks: np.ndarray) -> np.ndarray:
        """Marks of the distinct keys, as marks of the positions."""
        out = np.empty(len(self.places), dtype=bool)
        out[self.places] = marks[self.group]
        return out


def answer_flagged_elsewhere(table: pa.Table) -> pa.Table:
    """For each key, whether another slice sent the same key with its flag set."""
    low = np.uint32(2**31 - 1)
    asked = [np.frombuffer(x, np.uint32) for x in table.column("keys").to_pylist()]
    flagged = np.sort(np.concatenate([x[x > low] & low for x in asked]))
    seen = np.zeros(1 << 22, dtype=bool)
    seen[flagged >> np.uint32(9)] = True
    answers = []
    for keys in asked:
        own, bare = keys > low, keys & low
        bits = np.zeros(len(keys), dtype=bool)
        near = np.flatnonzero(seen[bare >> np.uint32(9)])
        found = np.searchsorted(flagged, bare[near], "right") - np.searchsorted(flagged, bare[near], "left")
        bits[near] = found > own[near]
        answers.append(bits)
    return packed_answers(table, answers)
