"""Collocations: phrases whose words follow each other far more often than by chance.

A phrase is counted by sorting all places of the corpus by the words that follow. Places
that agree in their next k words then lie together, and their number is the frequency of
that phrase of k words.

1. Places are routed by their leading two words: every slice of the corpus sends the distinct
   pairs with their counts, and learns which pairs are frequent. All other places are abandoned.
2. The remaining places, cut off before the first infrequent pair and merged where they
   agree, are routed by their leading pair again. Each task sorts its places by multikey
   quicksort: a three-way partition around a middle word; the part equal to it goes on with the
   next word, and its size is the count. Parts that are too small are abandoned at once.

For a pair too frequent for one task, each slice counts its phrases by itself, and these
counts are routed by the whole phrase.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazewatch.llm import slices
from hazewatch.llm.text import Words, gathered, mixed, strings, utf8
from hazewatch.session import work_dir

_APART = np.zeros(256, dtype=bool)
_APART[[9, 10, 11, 12, 13, 32, *b".,;:!?"]] = True
_PIECE_END = np.zeros(256, dtype=bool)
_PIECE_END[[10, 11, 12, 13, *b".,;:!?"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SUFFIXES = "route long, lang string, words string, n_words int, n long, whole boolean"
_COUNTS = "lang string, phrase string, n_words int, n long"


class _Slice:
    """Words of a slice's documents; `pairs` are hashes of language and two words of one piece, 0 at its end."""

    def __init__(self, table: pa.Table):
        table = slices.in_order(table)
        data, bounds = utf8(table.column("text"))
        self.words = words = Words(_LOWER[data], bounds, _APART)
        langs = table.column("rest").combine_chunks().field("lang").fill_null("und").dictionary_encode()
        langs = langs.combine_chunks() if isinstance(langs, pa.ChunkedArray) else langs
        self.languages = langs.dictionary
        self.lang = np.repeat(np.array(langs.indices, dtype=np.int64), np.diff(words.first))
        own = Words(*utf8(self.languages), np.zeros(256, dtype=bool))
        names = np.zeros(len(self.languages), dtype=np.uint64)
        names[np.diff(own.first) > 0] = own.hashes()
        self.hashes = words.hashes()
        self.hashes ^= names[self.lang]
        mixed(self.hashes)
        ends = np.concatenate([[0], np.cumsum(_PIECE_END[words.data])])
        joined = np.zeros(len(words), dtype=bool)
        joined[:-1] = ends[words.ends[:-1]] == ends[words.starts[1:]]
        joined[words.first[1:][np.diff(words.first) > 0] - 1] = False
        self.pairs = np.zeros(len(words), dtype=np.uint64)
        follows = np.flatnonzero(joined)
        self.pairs[follows] = mixed(self.hashes[follows] * _STEP + self.hashes[follows + 1]) | np.uint64(1)

        self.found, self.number, self.counts = np.unique(self.pairs, return_inverse=True, return_counts=True)

    def buckets(self, count: int) -> np.ndarray:
        """The bucket of each distinct pair; they ascend as the hashes do."""
        return _bucket(self.found, count)

    def phrase_hashes(self, reach: np.ndarray) -> np.ndarray:
        """One hash for the word at each place and the `reach` words after it."""
        out = self.hashes.copy()
        for step in range(1, int(reach.max(initial=0)) + 1):
            longer = np.flatnonzero(reach >= step)
            out[longer] = mixed(out[longer] * _STEP + self.hashes[longer + step])
        return out


def _bucket(hashes: np.ndarray, count: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def _answer_frequent(least: int, crowded: int):
    """For each pair of a bucket: whether it is frequent, and whether it is too frequent for one task."""

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x, np.uint32) for x in table.column("keys").to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint16) for x in table.column("extra").to_pylist()])
        _, number = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(number, counts)[number]
        bits = []
        for part in np.split(total, np.cumsum([len(x) for x in asked])[:-1]):
            bits.append(np.concatenate([part >= least, np.zeros(-len(part) % 8, bool), part >= crowded]))
        return slices.packed_answers(table, bits)

    return answer


def _suffixes(table: pa.Table, answers: pa.Table, buckets: int, longest: int) -> pa.Table:
    """The slice's places behind frequent pairs, its words, and the number of all words of each language."""
    part = _Slice(table)
    words, asked = part.words, part.buckets(buckets)
    frequent, crowded = (slices.unpacked_answers(answers, asked, plane)[part.number] & (part.pairs > 0) for plane in (0, 1))
    reach, linked = np.zeros(len(words), dtype=np.int64), np.ones(len(words), dtype=bool)
    for step in range(longest - 1):
        linked[: len(words) - step] &= frequent[step:]
        linked[len(words) - step :] = False
        reach += linked
    spaced, at = gathered(np.append(np.where(words.inner, words.data, np.uint8(32)), np.uint8(32)), words.starts, words.ends - words.starts + 1)
    out = []

    def add(places: np.ndarray, reach: np.ndarray, whole: bool) -> None:
        hashes = part.phrase_hashes(reach)[places]
        hashes, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        places = places[first]
        ends = places + reach[places]
        text = strings(*gathered(spaced, at[places], at[ends + 1] - at[places] - 1), pa.string())
        route = hashes if whole else part.pairs[places]
        columns = [_bucket(route, buckets), part.languages.take(pa.array(part.lang[places])), text, (ends - places + 1).astype(np.int32), counts]
        out.append(pa.table([*columns, np.full(len(places), whole)], names=names))

    names = ["route", "lang", "words", "n_words", "n", "whole"]
    add(np.flatnonzero(frequent & ~crowded), reach, False)
    for length in range(longest):
        places = np.arange(len(words)) if length == 0 else np.flatnonzero(crowded & (reach >= length))
        add(places, np.where(reach >= length, length, 0), True)
    total = np.bincount(part.lang, minlength=len(part.languages))
    none = np.zeros(len(total), np.int64)
    out.append(pa.table([none, part.languages, pa.array([""] * len(total)), none.astype(np.int32), total, none == 0], names=names))
    return pa.concat_tables(out)


def _sorted_counts(codes: np.ndarray, weights: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Prefixes of the rows of `codes` whose weights add up to `least`: a row that has it, its length, its weight.

    Multikey quicksort without writing the sorted rows; negative codes end a row.
    """
    found, open_parts = [], [(np.arange(len(codes)), 0)]
    while open_parts:
        rows, depth = open_parts.pop()
        column = codes[rows, depth]
        pivot = column[len(column) // 2]
        equal = column == pivot
        for part, deeper in ((rows[equal], 1), (rows[column < pivot], 0), (rows[column > pivot], 0)):
            total = int(weights[part].sum())
            if total < least or (deeper and pivot < 0):
                continue
            if deeper:
                found.append((part[0], depth + 1, total))
            if depth + deeper < codes.shape[1]:
                open_parts.append((part, depth + deeper))
    return found


def _count_phrases(table: pa.Table, least: int, longest: int) -> pa.Table:
    """Frequencies of the phrases that places of one route begin with."""
    lengths, whole = np.array(table.column("n_words")), np.array(table.column("whole"))
    split = pc.split_pattern(table.column("words").combine_chunks(), " ")
    split = split.combine_chunks() if isinstance(split, pa.ChunkedArray) else split
    words = np.array(split.flatten().dictionary_encode().indices)
    langs = table.column("lang").combine_chunks().dictionary_encode()
    langs = langs.combine_chunks() if isinstance(langs, pa.ChunkedArray) else langs
    codes = np.full((table.num_rows, longest + 1), -1, dtype=np.int32)
    # Counts of whole phrases are kept apart from places, by length: they count for no shorter phrase.
    codes[:, 0] = np.array(langs.indices) * (longest + 2) + np.where(whole, lengths + 1, 0)
    sizes = np.maximum(lengths, 1)
    row = np.repeat(np.arange(len(sizes)), sizes)
    codes[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1] = words
    codes[lengths == 0, 1] = -1
    found = np.array(_sorted_counts(codes, np.array(table.column("n")), least), dtype=np.int64).reshape(-1, 3)
    row, length, total = found[:, 0], found[:, 1] - 1, found[:, 2]
    counted = np.where(whole[row], length == lengths[row], length > 1)
    row, length, total = row[counted], length[counted], total[counted]
    text = [" ".join(x.split(" ")[:n]) for x, n in zip(table.column("words").take(pa.array(row)).to_pylist(), length.tolist())]
    return pa.table(
        {"lang": table.column("lang").take(pa.array(row)), "phrase": pa.array(text, pa.string()), "n_words": length.astype(np.int32), "n": total}
    )


def phrase_counts(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    least: int = 100,
    longest: int = 5,
    crowded: int = 1 << 20,
    slice_bytes: int = 4 << 20,
) -> DataFrame:
    """Frequencies of all phrases of up to `longest` words that occur `least` times in their language.

    Columns `lang`, `phrase` (words joined by one space), `n_words` and `n`. The empty phrase
    (`n_words` 0) has the number of all words of the language. Occurrences may overlap.
    Pairs found more than `crowded` times are counted slice by slice.
    """
    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    plan = slices.layout(chosen, "text", slice_bytes)
    dealt = slices.sliced(chosen, plan, "id", "text", ["lang"])

    def ask(table: pa.Table) -> pa.Table:
        part = _Slice(table)
        counts = np.minimum(part.counts, 2**16 - 1).astype(np.uint16)
        return slices.packed_questions(slices.slice_number(table), part.buckets(plan.buckets), part.found.astype(np.uint32), counts)

    def route(table: pa.Table, answers: pa.Table) -> pa.Table:
        return _suffixes(table, answers, plan.buckets, longest)

    def count(table: pa.Table) -> pa.Table:
        return _count_phrases(table, least, longest)

    asked = dealt.groupBy("slice").applyInArrow(ask, slices.QUESTIONS)
    answers = asked.groupBy("bucket").applyInArrow(_answer_frequent(least, crowded), slices.ANSWERS)
    places = dealt.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(route, _SUFFIXES)
    return places.groupBy("route").applyInArrow(count, _COUNTS)


def best_phrases(counts: DataFrame, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language by how much likelier they are than their parts by chance.

    `counts` is as `phrase_counts` returns it, with every part of a phrase in it. A phrase of
    frequency a is cut in two parts of frequencies l and r; with n words in the language its score is
    1000 * a * n / (l * r), rounded down. The cut with the lowest score counts. Phrases
    that never occur outside a longer one are left out.
    """
    phrases = counts.where("n_words > 1").withColumn("words", F.split("phrase", " ", -1))
    longer = phrases.where("n_words > 2").select(
        "lang", "n", F.explode(F.array(F.expr("slice(words, 1, n_words - 1)"), F.expr("slice(words, 2, n_words - 1)"))).alias("part")
    )
    inner = longer.select("lang", "n", F.array_join("part", " ").alias("phrase"))
    free = phrases.join(inner, ["lang", "phrase", "n"], "left_anti")
    cut = free.select("lang", "phrase", "n_words", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    halves = cut.select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.expr("slice(words, 1, k)"), " ").alias("left"),
        F.array_join(F.expr("slice(words, k + 1, n_words - k)"), " ").alias("right"),
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    words = counts.where("n_words = 0").select("lang", "n")
    known = halves.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(words, "lang")
    score = F.expr("(1000 * cast(a as decimal(19, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = known.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", least: int = 100, top: int = 2000) -> DataFrame:
    """The `top` collocations of each language: phrases of two to five words found at least `least` times.

    Letters A to Z are lower-cased. Punctuation (.,;:!?) and line ends part phrases; spaces and tabs part words.
    See `best_phrases` for the score and the columns; `rank` starts at 1, and equal scores go by frequency, then phrase.

    A null language is `und`. Null and empty texts have no words. Repeated rows and ids count each
    time. An empty table, or one without frequent phrases, gives an empty result. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "phrase_counts")
    phrase_counts(docs, doc_id, text, lang, least).write.parquet(path)
    return best_phrases(spark.read.parquet(path), top)
