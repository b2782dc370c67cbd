"""Periodic runs against a comparison of all words at all distances."""

import random
import re

import pytest

from hazewatch.llm import periodic_runs as operator

SCHEMA = "doc_id long, text string, n_words string, runs int"


def _runs(words: list[str], least: int) -> list[tuple]:
    """First word, length and smallest period of every run, the slow way."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def _loops(rng: random.Random, words: list[str], depth: int) -> list[str]:
    """Invented words, in blocks that repeat within blocks that repeat."""
    if depth == 0 or rng.random() < 0.3:
        return [rng.choice(words) for _ in range(rng.randint(1, 70))]
    block = _loops(rng, words, depth - 1)
    if rng.random() < 0.5:
        return block * rng.randint(2, 5) + block[: rng.randint(0, len(block))]
    return block + _loops(rng, words, depth - 1)


def _texts() -> list[str | None]:
    rng = random.Random(8)
    few, many = ["a", "b"], [f"w{k}" for k in range(60)]
    texts = [None, "", " \n", "one", "x " * 11, "x " * 12, "a b c d e f " * 2, "é 日 \x1c " * 9, "word " * 3000]
    block = [rng.choice(many) for _ in range(700)]
    texts += [" ".join(block * 2), " ".join(["start", *block, *block, *block[:300], "end"])]
    # A long run whose period itself consists of short loops, and one whose shorter run ends between its periods.
    texts += [" ".join((["a"] * 130 + ["b"]) * 3), " ".join((["a", "b", "c"] * 40 + ["a", "b"]) * 2)]
    return texts + ["  ".join(_loops(rng, rng.choice([few, many]), 4)[:2500]) for _ in range(60)]


@pytest.mark.parametrize("least", [12, 40])
def test_runs_and_collapsed_text_equal_the_slow_way(spark, least):
    texts = _texts()
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], SCHEMA).repartition(2)
    found = {r.doc_id: r for r in operator.periodic_runs(docs, least=least).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words, least)
        assert [tuple(r) for r in found[k].runs] == runs and found[k].n_words == len(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[k].collapsed_text == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_small_chunks_and_repeated_rows_change_nothing(spark, monkeypatch):
    docs = spark.createDataFrame([(1, text, "x", 1) for text in _texts()[-12:]] * 2, SCHEMA).coalesce(1)
    whole = sorted(map(str, operator.periodic_runs(docs).collect()))
    monkeypatch.setattr(operator, "_CHUNK_WORDS", 100)
    monkeypatch.setattr(operator, "_TRIES_AT_ONCE", 64)
    assert sorted(map(str, operator.periodic_runs(docs).collect())) == whole


def test_empty_table(spark):
    assert operator.periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
