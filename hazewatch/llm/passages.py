"""Removes passages of words that repeat an earlier passage, anywhere in the corpus.

Each document's words are cut into non-overlapping reference blocks, half as long as a
window, so that every window holds a whole block. The corpus indexes the blocks; every
rolling run of that length probes the index. Windows with a hit are extended to the full
window: its hash meets those of all other candidates, and all but the earliest are repeats.
Overlapping repeats join to maximal ones, and their words are cut.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hazewatch import session
from hazewatch.llm import slices
from hazewatch.llm.text import Words, covered, rolling, strings, utf8

_RESULT = ["n_words", "n_removed", "kept_text", "removed"]


def _probe(table: pa.Table, window: int, buckets: int) -> tuple[pa.Table, Words, np.ndarray, slices.Fingerprints]:
    table = slices.in_order(table)
    words = Words(*utf8(table.column("text")))
    hashes = words.hashes()
    block = (window + 1) // 2
    places = np.flatnonzero(words.within(block))
    in_document = places - np.repeat(words.first[:-1], np.diff(words.first))[places]
    probes = slices.Fingerprints(rolling(hashes, block)[places], in_document % block == 0, buckets)
    return table, words, hashes, probes


def _candidates(words: Words, hits: np.ndarray, window: int) -> np.ndarray:
    """Windows in which some run of half their length hit a reference block."""
    block = (window + 1) // 2
    marks = np.zeros(len(words), dtype=np.int32)
    marks[np.flatnonzero(words.within(block))[hits]] = 1
    total = np.concatenate([[0], np.cumsum(marks), np.full(window, marks.sum())])
    reach = window - block + 1
    return words.within(window) & (total[reach : reach + len(words)] > total[: len(words)])


class _FirstWindows:
    """Distinct candidate windows of a slice, each with its earliest place."""

    def __init__(self, hashes: np.ndarray, places: np.ndarray, window: int, buckets: int):
        # Runs of neighbouring candidates share most words, so all windows are hashed at once.
        keys = rolling(hashes, window)[places]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        fresh = np.ones(len(keys), dtype=bool)
        fresh[1:] = keys[1:] != keys[:-1]
        self.keys, self.places = keys[fresh], places[order[fresh]]
        self.buckets = ((self.keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _answer_earliest(table: pa.Table) -> pa.Table:
    """For each window, whether the asking slice holds its earliest copy; notes return as they are."""
    if table.column("bucket")[0].as_py() < 0:
        return pa.table({"slice": table.column("slice"), "bucket": table.column("bucket"), "bits": table.column("keys")})
    keys = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
    ranks = [np.frombuffer(x, np.int64) for x in table.column("extra").to_pylist()]
    sizes = [len(x) for x in keys]
    source = np.repeat(np.array(table.column("slice").to_pylist()), sizes)
    flat = np.concatenate(keys)
    order = np.lexsort((source, np.concatenate(ranks), flat))
    first = np.zeros(len(flat), dtype=bool)
    flat = flat[order]
    first[order] = np.append(True, flat[1:] != flat[:-1])[: len(flat)]
    return slices.packed_answers(table, np.split(first, np.cumsum(sizes)[:-1]))


def remove_repeated_passages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = 20,
    carry: Sequence[str] = (),
    keep_layout: bool = False,
    slice_bytes: int = 4 << 20,
) -> DataFrame:
    """Cuts every word covered by a window of `window` words that also starts earlier.

    "Earlier" means in a document with a smaller id, or in the same document before. Windows
    are judged on the input. Words are runs of characters other than ASCII white space.

    Returns one row per input row: `doc_id` (under its own name), `n_words`, `n_removed`,
    `kept_text` (kept words joined by one space, or with `keep_layout` the text without the cut
    words and the white space after them), `removed` (maximal runs of cut words as pairs of
    first word and count) and the columns named in `carry`, with `_carried` added to a name that
    the result has itself; other columns are ignored.

    Ids may be of any type that has an order. Null and empty texts have no words and give an empty
    `kept_text`. A null id counts as smaller than all others; rows that repeat an id are ordered by
    text. Texts shorter than a window lose nothing. An empty table gives an empty result. Copies of whole
    documents lose all their words but in the first copy, if they have at least `window` words.
    """
    if not isinstance(docs.schema[doc_id].dataType, IntegralType):
        row = F.struct(F.col(doc_id).alias("_id"), *carry).alias("_row")
        numbered = _numbered(docs, doc_id).select("_number", F.col(text).alias("_text"), row)
        found = remove_repeated_passages(numbered, "_number", "_text", window, ["_row"], keep_layout, slice_bytes)
        return slices.with_carried(found.select(F.col("_row._id").alias("id"), *_RESULT, F.col("_row").alias("rest")), doc_id, _RESULT, carry)
    plan = slices.layout(docs, text, slice_bytes)
    buckets = plan.buckets
    dealt = slices.sliced(docs, plan, doc_id, text, carry)

    def ask_blocks(table: pa.Table) -> pa.Table:
        number = slices.slice_number(table)
        _, _, _, probes = _probe(table, window, buckets)
        return slices.packed_questions(number, probes.buckets, probes.keys)

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return slices.packed_questions(0, np.zeros(0, np.int64), np.zeros(0, np.uint64))
        number = slices.slice_number(table)
        table, words, hashes, probes = _probe(table, window, buckets)
        found = slices.unpacked_answers(answers, probes.buckets) | (probes.flags & probes.repeated)
        candidate = _candidates(words, probes.at_places(found), window)
        first = _FirstWindows(hashes, np.flatnonzero(candidate), window, buckets)
        ids = np.array(table.column("id").cast(pa.int64()).fill_null(-(2**63)))
        owner = ids[np.searchsorted(words.first, first.places, "right") - 1] if len(first.places) else np.zeros(0, np.int64)
        note = slices.packed_questions(number, np.array([-1 - number]), np.packbits(candidate)[None, :])
        return pa.concat_tables([slices.packed_questions(number, first.buckets, first.keys, owner), note])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return out_schema(table).empty_table()
        table = slices.in_order(table)
        words = Words(*utf8(table.column("text")))
        removed = np.zeros(len(words), dtype=bool)
        if answers.num_rows:
            notes = [x for b, x in zip(answers.column("bucket").to_pylist(), answers.column("bits").to_pylist()) if b < 0]
            places = np.flatnonzero(np.unpackbits(np.frombuffer(notes[0], np.uint8), count=len(words)))
            if len(places):
                first = _FirstWindows(words.hashes(), places, window, buckets)
                earliest = slices.unpacked_answers(answers, first.buckets)
                repeats = np.zeros(len(words), dtype=bool)
                repeats[places] = True
                repeats[first.places[earliest]] = False
                removed = covered(repeats, window)
        kept, bounds = _text_as_it_was(words, removed) if keep_layout else _kept_text(words, ~removed)
        spans = _runs(removed, words.first)
        total = np.concatenate([[0], np.cumsum(removed)])
        return pa.table(
            {
                "id": table.column("id"),
                "n_words": np.diff(words.first),
                "n_removed": np.diff(total[words.first]),
                "kept_text": strings(kept, bounds, pa.string()),
                "removed": spans,
                "rest": table.column("rest"),
            }
        )

    def out_schema(table: pa.Table) -> pa.Schema:
        pair = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])
        kinds = [("id", table.schema.field("id").type), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()), ("removed", pa.list_(pair))]
        return pa.schema([*kinds, table.schema.field("rest")])

    blocks = dealt.groupBy("slice").applyInArrow(ask_blocks, slices.QUESTIONS)
    hits = blocks.groupBy("bucket").applyInArrow(slices.answer_flagged_elsewhere, slices.ANSWERS)
    windows = dealt.groupBy("slice").cogroup(hits.groupBy("slice")).applyInArrow(ask_windows, slices.QUESTIONS)
    firsts = windows.groupBy("bucket").applyInArrow(_answer_earliest, slices.ANSWERS)
    kinds = {field.name: field.dataType.simpleString() for field in dealt.schema}
    schema = (
        f"id {kinds['id']}, n_words long, n_removed long, kept_text string, "
        f"removed array<struct<first_word:long,n_words:long>>, rest {kinds['rest']}"
    )
    result = dealt.groupBy("slice").cogroup(firsts.groupBy("slice")).applyInArrow(cut, schema)
    return slices.with_carried(result, doc_id, _RESULT, carry)


def _numbered(docs: DataFrame, doc_id: str) -> DataFrame:
    """`docs` with `_number`, a whole number that ascends with the id, whatever its type; null for null."""
    folder = session.work_dir(docs.sparkSession, "document_numbers")
    ids = docs.select(F.col(doc_id).alias("_known")).where("_known is not null").distinct()
    ids.orderBy("_known").withColumn("_number", F.monotonically_increasing_id()).write.parquet(folder)
    numbers = docs.sparkSession.read.parquet(folder)
    return docs.join(numbers, docs[doc_id] == numbers["_known"], "left").drop("_known")


def _kept_text(words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of each text's kept words, joined by one space."""
    places = np.flatnonzero(kept)
    text = np.searchsorted(words.first, places, "right") - 1
    followed = places[:-1][text[1:] == text[:-1]] if len(places) else places
    inner = words.inner.copy()
    gone = np.flatnonzero(~kept)
    if len(gone):
        edges = np.zeros(len(inner) + 1, dtype=np.int8)
        edges[words.starts[gone]] += 1
        edges[words.ends[gone]] -= 1
        inner &= np.cumsum(edges[:-1], dtype=np.int8) == 0
    inner[words.ends[followed]] = True
    total = np.concatenate([[0], np.cumsum(inner)])
    data = np.where(words.inner, words.data, np.uint8(32))[inner]
    return data, total[words.bounds]


def _text_as_it_was(words: Words, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of each text without the removed words and the white space after them."""
    gone = np.flatnonzero(removed)
    text_ends = np.repeat(words.bounds[1:], np.diff(words.first))
    following = np.minimum(np.append(words.starts[1:], len(words.data))[: len(words)], text_ends)
    edges = np.zeros(len(words.data) + 1, dtype=np.int32)
    np.add.at(edges, words.starts[gone], 1)
    np.add.at(edges, following[gone], -1)
    kept = np.cumsum(edges[:-1]) == 0
    total = np.concatenate([[0], np.cumsum(kept)])
    return words.data[kept], total[words.bounds]


def _runs(marks: np.ndarray, first: np.ndarray) -> pa.Array:
    """Maximal runs of marks within each text, as lists of first word and count."""
    inside = marks.copy()
    begins = inside & ~np.append(False, inside[:-1])[: len(inside)]
    full = first[:-1][np.diff(first) > 0]
    begins[full] = inside[full]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)[: len(inside)]) + 1
    stops = np.searchsorted(ends, starts, "right")
    closing = ends[stops] if len(starts) else starts
    bounds = first[1:][np.searchsorted(first, starts, "right") - 1] if len(starts) else starts
    closing = np.minimum(closing, bounds)
    text_start = first[np.searchsorted(first, starts, "right") - 1] if len(starts) else starts
    pairs = pa.StructArray.from_arrays([pa.array(starts - text_start), pa.array(closing - starts)], ["first_word", "n_words"])
    offsets = np.searchsorted(starts, first).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pairs)
