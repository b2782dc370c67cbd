"""Language identification from the pieces of a public vocabulary.

Each language has a probability for every piece. A word's probability is the sum over all
ways to cut it into pieces, which a forward pass over its bytes computes; a text's is the
product over its words. Piece probabilities are learned by expectation maximisation: the
expected uses of a piece over all cuts of all words, weighted by how likely each cut is.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazewatch.llm.text import BYTE_CODES, Words, mixed, powers, utf8

SHORT_WORD = 31  # up to here, the probability of a word is a number that a double can hold
UNDETERMINED = "und"
_END = 32  # a blank ends each word, so that endings are pieces of their own
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LEAST = 1e-7
_PART_BYTES = 1 << 20
_STRETCH_BYTES = 1 << 16
_SAMPLE_PARTS = 64


class Pieces:
    """The pieces of a `tokenizers` word vocabulary that are letters, with every single byte; 0 is no piece."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        end = model["end_of_word_suffix"]
        plain = {chr(b): b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
        spare = iter(range(256, 512))
        letters = plain | {chr(next(spare)): b for b in range(256) if chr(b) not in plain}
        found = {bytes([b]) for b in [_END, *np.flatnonzero(_LETTERS).tolist()]}
        for name in model["vocab"]:
            piece = bytes(letters[x] for x in name.removesuffix(end)) + (b" " if name.endswith(end) else b"")
            if _LETTERS[list(piece.rstrip(b" "))].all():
                found.add(piece)
        self.longest = max(map(len, found))
        keys = np.array([self._key(x) for x in sorted(found)], dtype=np.uint64)
        self.count = len(keys) + 1
        self.keys = np.concatenate([[np.uint64(0)], keys])
        self.tables, left = [], np.arange(1, self.count)
        for shift in (44, 24, 4):  # most keys have a slot of their own; the others get one in the next table
            slots = np.zeros(1 << 20, dtype=np.int32)
            place = (self.keys >> np.uint64(shift)).astype(np.int64) & ((1 << 20) - 1)
            slots[place[left]] = left
            self.tables.append((np.uint64(shift), slots))
            left = left[slots[place[left]] != left]
            if not len(left):
                break

    @staticmethod
    def _key(piece: bytes) -> np.uint64:
        codes = BYTE_CODES[list(piece)] * powers(len(piece))[: len(piece)]
        return mixed(codes.sum(dtype=np.uint64, keepdims=True))[0]

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(keys.shape, dtype=np.int32)
        for shift, slots in self.tables:
            place = slots[(keys >> shift).astype(np.int64) & ((1 << 20) - 1)]
            out = np.where(self.keys[place] == keys, place, out)
        return out

    def in_words(self, letters: np.ndarray) -> list[np.ndarray]:
        """For each length from 1 on, the piece that begins at each byte of each word (a row of `letters`)."""
        codes, sums, out = BYTE_CODES[letters], np.zeros(letters.shape, dtype=np.uint64), []
        for size in range(1, min(self.longest, letters.shape[1]) + 1):
            width = letters.shape[1] - size + 1
            sums = sums[:, :width] + codes[:, size - 1 :] * powers(size)[size - 1]
            out.append(self.find(mixed(sums.copy())))
        return out


@lru_cache(maxsize=2)
def pieces_of(path: str) -> Pieces:
    return Pieces(path)


def _distinct_words(texts: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Distinct words as matrices of bytes with their numbers, the word at each place, and each text's first place.

    Words of similar length share a matrix, which ends each with a blank and fills it up with zeros.
    """
    data, bounds = utf8(texts)
    data = data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    after = np.flatnonzero(data[:-1] == 0xC3) + 1  # accented Latin capitals
    data[after[(data[after] >= 0x80) & (data[after] <= 0x9E)]] += 32
    words = Words(data, bounds, ~_LETTERS)
    _, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
    starts, sizes = words.starts[first], (words.ends - words.starts)[first]
    groups, low = [], 0
    longest = int(sizes.max()) if len(sizes) else 0
    for most in (6, 10, 16, SHORT_WORD, *(1 << k for k in range(6, longest.bit_length() + 1))):
        chosen = np.flatnonzero((sizes > low) & (sizes <= most))
        low = most
        if len(chosen):
            reach = np.arange(most + 1)
            letters = data[np.minimum(starts[chosen, None] + reach, len(data) - 1)]
            letters = np.where(reach < sizes[chosen, None], letters, np.where(reach == sizes[chosen, None], np.uint8(_END), np.uint8(0)))
            groups.append((letters, chosen))
    return groups, place, words.first


def _forward(found: list[np.ndarray], ends: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Summed probability of all cuts of each word's first 0, 1, 2, ... bytes, for each language."""
    rows, width = found[0].shape
    sums = np.zeros((width + 1, rows, chances.shape[1]))
    sums[0] = 1
    for end in range(1, int(ends.max()) + 1):
        for size in range(1, min(end, len(found)) + 1):
            sums[end] += sums[end - size] * chances[found[size - 1][:, end - size]]
    return sums


def _long_words(letters: np.ndarray, ends: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Logarithm of the summed probability of all cuts of each long word, for each language.

    Only the sums of the last few bytes are held, as multiples of the newest one, since the
    probability of a long word is too small for a number.
    """
    rows, width = letters.shape
    reach, names = pieces.longest, chances.shape[1]
    recent = np.zeros((rows, reach, names))
    recent[:, 0] = 1  # the sum up to the last byte, then those further back
    total, out = np.zeros((rows, names)), np.zeros((rows, names))
    stretch = max(1, _STRETCH_BYTES // rows)
    for low in range(0, width, stretch):
        early = max(0, low - reach + 1)  # pieces that end in this stretch may begin before it
        found = pieces.in_words(letters[:, early : low + stretch])
        places = np.arange(low, min(low + stretch, width)) + 1
        endings = np.zeros((len(places), rows, reach), dtype=np.int32)
        for size, beginning in enumerate(found, 1):
            begins = places - size - early
            endings[begins >= 0, :, size - 1] = beginning[:, begins[begins >= 0]].T
        for place, ending in zip(places, endings):
            step = (recent * chances[ending]).sum(1)
            step[place > ends] = 1
            total += np.log(step)
            out[ends == place] = total[ends == place]
            recent = np.concatenate([np.ones((rows, 1, names)), recent[:, :-1] / step[:, None]], axis=1)
    return out


def _learned(texts: pa.Array, pieces: Pieces, rounds: int) -> np.ndarray:
    """Probability of each piece, from the texts of one language."""
    groups, place, _ = _distinct_words(texts)
    often = np.bincount(place).astype(float) if len(place) else np.zeros(0)
    ready = []
    for letters, chosen in groups:
        if letters.shape[1] > SHORT_WORD + 1:  # learned from in parts
            parts = -(-letters.shape[1] // SHORT_WORD)
            letters = np.pad(letters, ((0, 0), (0, parts * SHORT_WORD - letters.shape[1]))).reshape(-1, SHORT_WORD)
            chosen = np.repeat(chosen, parts)[letters[:, 0] > 0]
            letters = letters[letters[:, 0] > 0]
        ready.append((pieces.in_words(letters), (letters > 0).sum(1), often[chosen]))
    chances = np.full((pieces.count, 1), 1 / pieces.count)
    chances[0] = 0
    for _ in range(rounds):
        uses = np.full(pieces.count, 0.01)
        for found, ends, weights in ready:
            sums = _forward(found, ends, chances)
            rows = np.arange(len(ends))
            back = np.zeros(sums.shape[:2])
            back[ends, rows] = weights / np.maximum(sums[ends, rows, 0], 1e-300)
            for start in range(int(ends.max()) - 1, -1, -1):
                for size in range(1, min(len(found), sums.shape[0] - 1 - start) + 1):
                    piece = found[size - 1][:, start]
                    share = chances[piece, 0] * back[start + size]
                    back[start] += share
                    uses += np.bincount(piece, share * sums[start, :, 0], pieces.count)
        uses[0] = 0
        chances = np.maximum(uses / uses.sum(), _LEAST)[:, None]
        chances[0] = 0
    return chances[:, 0]


def learn_languages(
    docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", most_rows: int = 1000, rounds: int = 3
) -> dict[str, np.ndarray]:
    """Piece probabilities for each language that `lang` names.

    Learns from at most `most_rows` documents of each language, those with the smallest hashes
    of their ids; each language is learned in a task of its own. Rows without language or text are left
    out. Words of over 31 bytes are learned from in parts of that length.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    rows = rows.where("lang is not null and text is not null")
    # Chosen within parts first, so that no task orders all ids of a frequent language.
    chosen = rows.select("id", "lang", F.pmod(F.xxhash64("id"), F.lit(_SAMPLE_PARTS)).alias("part"))
    for group in (("lang", "part"), ("lang",)):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("id"), "id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most_rows)
    sample = rows.join(chosen.select("id", "lang"), ["id", "lang"])

    def learn(table: pa.Table) -> pa.Table:
        texts = table.sort_by("id").column("text").combine_chunks()
        return pa.table({"lang": table.column("lang").slice(0, 1), "chances": [_learned(texts, pieces_of(vocabulary), rounds).tolist()]})

    found = sample.groupBy("lang").applyInArrow(learn, "lang string, chances array<double>")
    return {row["lang"]: np.array(row["chances"]) for row in found.orderBy("lang").collect()}


def predict_languages(
    docs: DataFrame, languages: dict[str, np.ndarray], vocabulary: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The most likely of the learned languages for every whole text.

    Returns one row per input row: `doc_id` (under its own name), `lang_pred` and `score`, the
    chosen language's share of the probability. Texts that are null or have no letter are
    `und` with a score of 0, as is all text if no language was learned. Ties go to the first name in order.
    Repeated rows are judged each; other columns are ignored.
    """
    names = sorted(languages)
    table = np.stack([languages[x] for x in names], axis=1) if names else np.zeros((1, 0))
    kind = docs.schema[doc_id].dataType.simpleString()

    def judge(texts: pa.Array) -> tuple[list[str], list[float]]:
        groups, place, first = _distinct_words(texts)
        likely = np.zeros((int(place.max()) + 1 if len(place) else 1, len(names)))
        pieces = pieces_of(vocabulary)
        for letters, chosen in groups:
            ends = (letters > 0).sum(1)
            if letters.shape[1] > SHORT_WORD + 1:
                likely[chosen] = _long_words(letters, ends, pieces, table)
                continue
            sums = _forward(pieces.in_words(letters), ends, table)[ends, np.arange(len(ends))]
            likely[chosen] = np.log(np.maximum(sums, 1e-300))
        total = np.concatenate([np.zeros((1, len(names))), np.cumsum(likely[place], axis=0)]) if len(place) else np.zeros((1, len(names)))
        scores = total[first[1:]] - total[first[:-1]]
        shares = np.exp(scores - scores.max(1, keepdims=True))
        best = shares.argmax(1)
        return [names[k] for k in best], (shares.max(1) / shares.sum(1)).tolist()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(np.diff(utf8(batch.column(1))[1]))
            low = 0
            while low < batch.num_rows:
                before = sizes[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(sizes, before + _PART_BYTES)))
                some = batch.slice(low, high - low)
                found, scores = judge(some.column(1)) if names else ([UNDETERMINED] * some.num_rows, [0.0] * some.num_rows)
                for k, whole in enumerate(some.column(1)):
                    if not any(map(str.isalpha, whole.as_py() or "")):  # ends at the first letter
                        found[k], scores[k] = UNDETERMINED, 0.0
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(found), pa.array(scores)], ["id", "lang_pred", "score"])
                low = high

    picked = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    return picked.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", doc_id)
