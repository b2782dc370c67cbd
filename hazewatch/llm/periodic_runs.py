"""Stretches of text in which the same words return at a fixed distance.

Menus, tables of contents and stuck generators repeat a block over and over. Such a run has
a period: each of its words equals the word one period later.

Periods below 64 words are found by direct comparison at every distance. Longer ones are
searched for at scales, each twice the last. At a scale, every window of words picks the run
of words with the smallest hash in it (its minimizer). Inside a run, windows one period
apart hold the same words, so that they pick equal minimizers one period apart; such pairs
are extended to both sides as long as the words agree. Places that lie in a run with a much
shorter period are never picked, since their hashes return too often; there, every distance
of the scale is tried from the word at which the shorter run breaks off. Each run contains
such a pair or such a word, so none is missed, and a text of n words takes about n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazewatch.llm.text import Words, joined_words, mixed, strings, utf8

_SHORT_PERIODS = 64
_CHUNK_WORDS = 1 << 18
_TRIES_AT_ONCE = 1 << 20
_NEVER = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Texts:
    """Hashes of all stretches of 1, 2, 4, ... words; a text's words are `begins` to `ends` of each."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray):
        sizes = np.diff(first)
        self.begins = np.repeat(first[:-1], sizes)
        self.ends = np.repeat(first[1:], sizes)
        self.longest = int(sizes.max(initial=0))
        self.levels = [hashes]
        while 2 << (len(self.levels) - 1) <= self.longest:
            last, reach = self.levels[-1], 1 << (len(self.levels) - 1)
            level = last * _STEP
            level[:-reach] += last[reach:]
            self.levels.append(mixed(level))

    def equal(self, left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
        """Whether the 2^level words from `left` and from `right` on (further right) agree, within one text."""
        inside = (left >= self.begins[right]) & (right + (1 << level) <= self.ends[right])
        hashes = self.levels[level]
        inside[inside] = hashes[left[inside]] == hashes[right[inside]]
        return inside

    def extended(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rows of first word, end and period: how far the words around each pair agree."""
        ahead, back = np.zeros_like(left), np.zeros_like(left)
        for level in reversed(range(len(self.levels))):
            reach = 1 << level
            fits = right + ahead + reach <= self.ends[left]
            fits[fits] = self.equal((left + ahead)[fits], (right + ahead)[fits], level)
            ahead[fits] += reach
            fits = left - back - reach >= self.begins[left]
            fits[fits] = self.equal((left - back - reach)[fits], (right - back - reach)[fits], level)
            back[fits] += reach
        return np.stack([left - back, right + ahead, right - left], axis=1)


def _short_runs(texts: _Texts) -> list[np.ndarray]:
    """Stretches with a period below 64. Any run has at least six words that return one period later."""
    if len(texts.levels) < 3:
        return []
    hashes, found = texts.levels[2], []
    for period in range(1, min(_SHORT_PERIODS, texts.longest - 4)):
        same = np.flatnonzero(hashes[:-period] == hashes[period:])
        same = same[same + period + 4 <= texts.ends[same]]
        if len(same):
            breaks = np.flatnonzero(np.diff(same) > 1)
            heads, tails = same[np.append(0, breaks + 1)], same[np.append(breaks, len(same) - 1)]
            found.append(np.stack([heads, tails + 4 + period, np.full(len(heads), period)], axis=1))
    return found


def _minimizer_pairs(texts: _Texts, scale: int, periodic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal minimizers that lie `scale` to `2 * scale` words apart."""
    level = scale.bit_length() - 3
    size, window = 1 << level, 2 << level
    places = np.arange(len(periodic))
    low = np.uint64((1 << max(len(places).bit_length(), 1)) - 1)
    # Hash above, place below: the smallest is the leftmost of the smallest hashes.
    least = (texts.levels[level] & ~low) | places.astype(np.uint64)
    least[periodic | (places + size > texts.ends)] = _NEVER
    reach = 1
    while reach < window:
        least[:-reach] = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = least[(places + window + size - 1 <= texts.ends) & (least != _NEVER)]
    least = np.sort(least[np.append(True, least[1:] != least[:-1])[: len(least)]])
    hashes, picked = least & ~low, (least & low).astype(np.int64)
    left, right, step = [], [], 1
    while step < len(picked):
        apart = picked[step:] - picked[:-step]
        near = (hashes[step:] == hashes[:-step]) & (apart < 2 * scale)
        if not near.any():
            break
        near = np.flatnonzero(near & (apart >= scale))
        left.append(picked[near])
        right.append(picked[near + step])
        step += 1
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _pairs_at_breaks(texts: _Texts, scale: int, breaks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a word at which a shorter run breaks off and an equal one, at every distance of the scale."""
    level = scale.bit_length() - 3
    size = 1 << level
    tries = max(_TRIES_AT_ONCE // scale, 1)
    for start in range(0, len(breaks), tries):
        at = np.repeat(breaks[start : start + tries], scale)
        periods = np.tile(np.arange(scale, 2 * scale), len(at) // scale)
        for left, right in ((at - periods, at), (at, at + periods)):
            inside = (left >= texts.begins[at]) & (right < texts.ends[at])
            left, right = left[inside], right[inside]
            # Of the words that must agree around a pair, at least `size` lie on one side.
            agree = texts.equal(left, right, level)
            behind = np.flatnonzero(~agree & (left - size + 1 >= texts.begins[left]))
            agree[behind] = texts.equal(left[behind] - size + 1, right[behind] - size + 1, level)
            yield left[agree], right[agree]


def _distinct(runs: list[np.ndarray], least: int) -> np.ndarray:
    """Long enough runs by first word, each stretch once with its smallest period."""
    rows = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    lengths = rows[:, 1] - rows[:, 0]
    rows = rows[(lengths >= least) & (lengths >= 2 * rows[:, 2])]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    return rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[: len(rows)]]


def find_runs(hashes: np.ndarray, first: np.ndarray, least: int = 12) -> np.ndarray:
    """All runs in texts given as word hashes; text d has the words `first[d]` to `first[d + 1]`.

    A row holds a run's first word, its end and its smallest period. Rows ascend by first word,
    then period. `least` is the smallest length of a run, 12 or more.
    """
    texts = _Texts(hashes, first)
    runs = _distinct(_short_runs(texts), least)
    scale = _SHORT_PERIODS
    while 2 * scale <= texts.longest:
        size = scale // 4
        shorter = runs[(runs[:, 2] <= size // 4) & (runs[:, 1] - runs[:, 0] >= size)]
        edges = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(edges, shorter[:, 0], 1)
        np.add.at(edges, shorter[:, 1] - size + 1, -1)
        found = [texts.extended(*_minimizer_pairs(texts, scale, np.cumsum(edges[:-1]) > 0))]
        breaks = np.unique(shorter[shorter[:, 1] < texts.ends[shorter[:, 0]], 1])
        found += [texts.extended(left, right) for left, right in _pairs_at_breaks(texts, scale, breaks)]
        runs = _distinct([runs, *found], least)
        scale *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _described(column: pa.ChunkedArray | pa.Array, least: int) -> list[pa.Array]:
    """Word counts, runs and collapsed texts of a few texts."""
    words = Words(*utf8(column))
    runs = find_runs(words.hashes(), words.first, least)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    owner = np.searchsorted(words.first, runs[:, 0], "right") - 1
    kind = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - words.first[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
        ["start", "length", "period"],
    )
    offsets = np.searchsorted(runs[:, 0], words.first).astype(np.int32)
    collapsed = strings(*joined_words(words, np.cumsum(edges[:-1]) == 0), pa.string())
    return [pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(offsets), kind), collapsed]


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 12) -> DataFrame:
    """Finds every periodic run of each text, and the text without the repetitions.

    Words are runs of characters other than ASCII white space. A run is a stretch of at least
    `least` words (12 or more) and at least two periods that no neighbouring word extends; its
    period is the smallest one. Runs may overlap or lie within each other. Words are compared
    by 64-bit hashes.

    Returns one row per input row: `doc_id` (under its own name), `n_words`, `runs` (structs of
    first word, length and period, ascending by first word and period) and `collapsed_text`: the words
    that no run repeats, joined by one space, so that of each run its first period stays.
    Other columns are ignored.

    Null and empty texts have no words, no runs and an empty `collapsed_text`. Rows are judged
    one by one, so repeated rows and ids make no difference; an empty table gives an empty result.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            sizes = np.diff(utf8(column)[1])
            # Texts of similar length together: the longest decides how many scales there are.
            order = np.argsort(sizes, kind="stable")
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes[order]) // (4 * _CHUNK_WORDS))) + 1
            for rows in np.split(order, cuts):
                if len(rows):
                    part = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([part.column("id"), *_described(part.column("text"), least)], names)

    names = ["id", "n_words", "runs", "collapsed_text"]
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(describe, schema)
    return found.withColumnRenamed("id", doc_id)
