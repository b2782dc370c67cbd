"""Language scores against a sum over all ways to cut each word, listed one by one."""

import json
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from hazewatch.llm.language import Pieces, learn_languages, predict_languages

NAMES = ["th", "the", "in", "king", "thinking", "abcdefghijklmnop", "ng</w>", "g</w>", "thinking</w>", "ab", "é".encode().decode("latin-1") + "</w>", "9a"]


@pytest.fixture
def vocabulary(tmp_path):
    path = tmp_path / "words.json"
    path.write_text(json.dumps({"model": {"end_of_word_suffix": "</w>", "vocab": {x: k for k, x in enumerate(NAMES)}}}), encoding="utf-8")
    return str(path)


def _cuts(word: bytes, chances: dict[bytes, Fraction]):
    """Probability of every way to cut a word."""
    if not word:
        yield Fraction(1)
    for size in range(1, len(word) + 1):
        if word[:size] in chances:
            for rest in _cuts(word[size:], chances):
                yield chances[word[:size]] * rest


def _logarithm(word: bytes, chances: dict[bytes, Fraction]) -> float:
    if len(word) < 14:
        return math.log(sum(_cuts(word, chances)))
    sums = [Fraction(1)]
    for end in range(1, len(word) + 1):
        sums.append(sum(sums[k] * chances[word[k:end]] for k in range(max(0, end - 17), end) if word[k:end] in chances))
    return math.log(sums[-1].numerator) - math.log(sums[-1].denominator)


@pytest.mark.parametrize("text", ["thinking", "The thinking king, é 9a", "abcdefghijklmnop", "thinking" * 9, "ab" * 200 + " the " + "king" * 40 + "é"])
def test_score_is_the_share_of_all_cuts(spark, vocabulary, text):
    pieces = Pieces(vocabulary)
    known = [bytes([b]) for b in range(32, 256)]
    known += [x.removesuffix("</w>").encode("latin-1") + b" " * x.endswith("</w>") for x in NAMES[:-1]]
    known = [x for x in known if pieces.find(np.array([Pieces._key(x)]))[0]]
    rng, tables, named = random.Random(2), {}, {}
    for name in ("one", "two"):
        # Close to each other, so that neither language takes the whole probability.
        weights = {x: Fraction(1000 + rng.randint(0, 5), 1000) / len(known) for x in known}
        tables[name] = np.zeros(pieces.count)
        for x, weight in weights.items():
            tables[name][pieces.find(np.array([Pieces._key(x)]))[0]] = float(weight)
        named[name] = weights
    words = text.lower().replace(",", " ").replace("9", " ").split()
    gap = sum(_logarithm(w.encode() + b" ", named["one"]) - _logarithm(w.encode() + b" ", named["two"]) for w in words)
    [found] = predict_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), tables, vocabulary).collect()
    assert found.lang_pred == ("one" if gap > 0 else "two")
    assert found.score == pytest.approx(1 / (1 + math.exp(-abs(gap))), abs=1e-9)


def test_empty_repeated_and_clashing_rows(spark, vocabulary):
    schema = "doc_id long, text string, lang string, id string, score string, place int"
    rows = [(1, "the king", "a", "x", "y", 1), (1, "the king", "a", "x", "y", 1), (2, None, "a", "", "", 2), (3, "ab " * 50 + "ab" * 90, "b", "", "", 3)]
    docs = spark.createDataFrame(rows, schema)
    languages = learn_languages(docs, vocabulary)
    found = sorted((r.doc_id, r.lang_pred) for r in predict_languages(docs, languages, vocabulary).collect())
    assert found == [(1, "a"), (1, "a"), (2, "und"), (3, "b")]
    assert predict_languages(docs.limit(0), languages, vocabulary).count() == 0
    assert learn_languages(docs.limit(0), vocabulary) == {}
