"""Verdicts of the quality rules on invented texts of several languages, and their counts."""

import math
import random
import re

import pytest

from hazewatch.llm import quality_rules as rules

SCHEMA = "doc_id long, text string, lang string, n_words string"
ENGLISH = "the of and to in is that it for was with be on this are by as from at an house water people great small world country".split()
RUSSIAN = "и в не на я что он с как это дом вода люди большой мир страна город день время рука дело жизнь глаз слово место лицо".split()


def _texts(words: list[str], count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(120)) + "." for _ in range(count)]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(k, text, "en") for k, text in enumerate(_texts(ENGLISH, 40, 1))]
    rows += [(100 + k, text, "ru") for k, text in enumerate(_texts(RUSSIAN, 10, 2))]
    junk = "".join(random.Random(3).choice("#*$%&|<>0123456789 ") for _ in range(900))
    rows += [(200, junk, "en"), (201, junk, None), (202, _texts(RUSSIAN, 1, 4)[0], None), (203, None, None)]
    rows += [(204, "# $5 <b>\n\n same line\nsame line\n same line\n\t\n" + rows[0][1], "en")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    return {row[0]: row[1] for row in rows}, {r.doc_id: r for r in rules.quality_rules(docs).collect()}


def test_clean_texts_of_every_language_stay(verdicts):
    texts, found = verdicts
    assert all(found[k].kept for k in texts if k < 200 or k == 202)
    assert not any(found[k].kept for k in (200, 201, 203))


def test_symbols_and_repeated_lines_are_counted(verdicts):
    texts, found = verdicts
    for k, text in texts.items():
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert found[k].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found[k].n_dup_lines == len(lines) - len(set(lines))


def test_distance_equals_a_direct_calculation(spark):
    p, q = [0.5, 0.25, 0.25, 0.0], [0.1, 0.0, 0.6, 0.3]
    middle = [(a + b) / 2 for a, b in zip(p, q)]
    apart = sum(a * math.log2(a / m) for a, m in zip(p, middle) if a) + sum(b * math.log2(b / m) for b, m in zip(q, middle) if b)
    table = spark.createDataFrame([(p,), (q,)], "shares array<double>")
    first, second = [r[0] for r in table.select(rules.distance(table["shares"], q)).collect()]
    assert first == pytest.approx(math.sqrt(apart / 2)) and second == pytest.approx(0, abs=1e-7)


def test_every_language_has_a_reference(spark):
    # Invented: sixty languages of letters, and one of digits that fewer documents have.
    rows = [(k, _texts(ENGLISH, 1, k)[0], f"x{k // 2}") for k in range(120)]
    rng = random.Random(7)
    numbers = [" ".join(str(rng.randint(1000, 9999)) for _ in range(120)) for _ in range(3)]
    rows += [(200, numbers[0], "zz"), (201, numbers[1], None), (202, numbers[2], "x1")]
    signs = " ".join("".join(rng.choice("#*$%&|<>") for _ in range(5)) for _ in range(120))
    rows += [(203, signs, None)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    found = {r.doc_id: r for r in rules.quality_rules(docs).collect()}
    assert len(found) == len(rows)
    assert all(found[k].kept and found[k].character_distance < 0.1 for k in (200, 201, 202))
    assert not found[203].kept and found[203].character_distance > 0.3
