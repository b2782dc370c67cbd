"""Collocations against direct counting, over small invented texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from hazewatch.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def _rows() -> list[tuple]:
    """Invented texts over few words, so that phrases return; with odd white space, nulls and repeated rows."""
    rng = random.Random(5)
    vocabulary = ["a", "B", "cé", "\x01d", "e'", "日", "g-h", "i"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b", "! "]
    texts = [None, "", " .\n", "one", "a b " * 400]
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 150)):
            words += ["New", "yorK", "city"] if rng.random() < 0.1 else [rng.choice(vocabulary)]
        texts.append("".join(w + rng.choice(gaps) for w in words))
    rows = [(k, text, rng.choice(["en", "en", "fr", None]), 1, "x") for k, text in enumerate(texts)]
    return rows + rows[:9]


def _counts(rows: list[tuple]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(len(words)):
                for size in range(1, 6):
                    if k + size <= len(words):
                        counts[lang or "und"][tuple(words[k : k + size])] += 1
    return counts


def _expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    out = []
    for lang, f in _counts(rows).items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inner = {(p[i:j], c) for p, c in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        best = []
        for p, a in found.items():
            if (p, a) not in inner:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "top"), [(4, 50), (30, 2000)])
def test_collocations_equal_direct_counting(spark, least, top):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, phrases.collocations(docs, least=least, top=top).collect())) == _expected(rows, least, top)


@pytest.mark.parametrize("crowded", [5, 40, 10**6])
def test_counts_do_not_depend_on_slices_or_crowded_pairs(spark, crowded):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = phrases.phrase_counts(docs, least=5, crowded=crowded, slice_bytes=2000).where("n_words > 0").collect()
    expected = {(lang, " ".join(p), c) for lang, f in _counts(rows).items() for p, c in f.items() if c >= 5}
    assert {(r.lang, r.phrase, r.n) for r in found} == expected
    assert len(found) == len(expected)


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r, n = 10**11 + 7, 3 * 10**11 + 1, 5 * 10**11 + 3, 10**14 + 9
    rows = [("en", "", 0, n), ("en", "x", 1, l), ("en", "y", 1, r), ("en", "x y", 2, a)]
    found = phrases.best_phrases(spark.createDataFrame(rows, "lang string, phrase string, n_words int, n long")).first()
    assert found.score == 1000 * a * n // (l * r)
