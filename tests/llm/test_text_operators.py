"""Operators on texts against brute force, over small invented texts."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hazewatch.llm import bpe, language, near_duplicates, packing, passages, quality_model, quality_rules, repeats, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, slice int, bucket string, id string, rest string"


def _texts() -> list[str | None]:
    """Invented texts: shared passages, exact and near copies, loops, and odd cases."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(60))
    texts: list[str | None] = [None, "", " \n\t ", "one", "a b c d", "x" * 3000, "loop it " * 300, "日本語 \x1c Σίσυφος <|endoftext|>"]
    for k in range(40):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(5, 250))]
        if k % 3 == 0:
            words[3:3] = passage.split(" ")
        texts.append(("\n" if k % 5 == 0 else " ").join(words))
    near = texts[10].split(" ")
    texts += [texts[10], texts[10], " ".join([*near[:-2], "changed"]), texts[12].upper()]
    return texts


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [(k * 7 % 101, text, 1, "b", "i", "r") for k, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_tokens_equal_the_library(docs, rows):
    tool = Tokenizer.from_file(bpe.default_vocabulary())
    tokens = bpe.encode_documents(docs, bpe.default_vocabulary())
    found = {r.doc_id: (r.ids, r.decoded) for r in bpe.decode_documents(tokens, bpe.default_vocabulary()).collect()}
    for doc_id, text, *_ in rows:
        ids = tool.encode(text or "", add_special_tokens=False).ids
        assert found[doc_id] == (ids, tool.decode(ids, skip_special_tokens=False))


@pytest.mark.parametrize("slice_bytes", [4 << 20, 4000])
def test_later_passages_are_cut(docs, rows, slice_bytes):
    seen, expected = set(), {}
    for doc_id, text in sorted((r[0], r[1]) for r in rows):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone[start : start + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = (len(words), sum(gone), " ".join(w for w, cut in zip(words, gone) if not cut))
    found = passages.remove_repeated_passages(docs, slice_bytes=slice_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
    assert all(sum(x.n_words for x in r.removed) == r.n_removed for r in found)


def test_passages_of_a_very_long_text_are_cut_elsewhere(spark):
    # 2.2 million random short words, and 60 texts that each repeat 40 of them.
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)
    words = np.full((2_200_000, 4), 32, np.uint8)
    words[:, :3] = letters[np.random.default_rng(7).integers(0, 26, (len(words), 3))]
    long_text = words.tobytes().decode()
    copies = [(k + 1, long_text[k * 140_000 : k * 140_000 + 160]) for k in range(60)]
    docs = spark.createDataFrame([(0, long_text), *copies], "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in passages.remove_repeated_passages(docs).select("doc_id", "n_removed").collect()}
    assert found == {0: 0} | {k + 1: 40 for k in range(60)}


@pytest.mark.parametrize("sizes", [{}, {"slice_bytes": 5000, "shard_bytes": 1000}])
def test_repeated_strings_are_cut(docs, rows, sizes):
    data = {r[0]: (r[1] or "").encode() for r in rows}
    often = Counter(text[k : k + 200] for text in data.values() for k in range(len(text) - 199))
    expected = {}
    for doc_id, text in data.items():
        gone = np.zeros(len(text), bool)
        for start in range(len(text) - 199):
            if often[text[start : start + 200]] > 1:
                gone[start : start + 200] = True
        expected[doc_id] = (len(text), int(gone.sum()), bytes(np.frombuffer(text, np.uint8)[~gone]))
    found = repeats.remove_repeated_strings(docs, **sizes).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == expected


def test_a_line_in_most_texts_does_not_gather_them_in_one_shard(spark, monkeypatch):
    # Random letters made up for the test, around one line; the last 20 texts repeat others from the line on.
    rng = random.Random(9)
    line = "".join(rng.choices("abcdefgh", k=150))
    sides = [["".join(rng.choices("abcdefgh", k=300)) for _ in range(2)] for _ in range(400)]
    texts = [a + line + b for a, b in sides] + ["#" * 30 + line + b for _, b in sides[:20]]
    compare = repeats._repeated_strings

    def compare_few(texts, keys, length, shard_bytes):
        sizes = Counter()
        for key, text in zip(keys.tolist(), texts):
            sizes[key] += len(text)
        assert max(sizes.values(), default=0) < 30_000
        return compare(texts, keys, length, shard_bytes)

    monkeypatch.setattr(repeats, "_repeated_strings", compare_few)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in repeats.remove_repeated_strings(docs, shard_bytes=4000).collect()}
    assert found == {k: 450 if k < 20 or k >= 400 else 0 for k in range(420)}


@pytest.mark.parametrize("block", [1024, 2])
def test_near_duplicate_groups(docs, rows, block):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:  # spreads the smallest id over links
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in sets
    }


def test_corpus_keeps_one_of_texts_that_overlap_by_four_fifths(spark):
    words = [f"w{k}" for k in range(104)]
    # 90 of 110 shingles are shared with the first text, then 88 of 112.
    texts = [" ".join([*words[: 104 - n], *[f"{n}x{k}" for k in range(n)]]) for n in (0, 10, 12)]
    docs = spark.createDataFrame([(k, text, "en", "s", len(text)) for k, text in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_packing_loses_no_token(docs, rows):
    tool = Tokenizer.from_file(bpe.default_vocabulary())
    found = packing.pack_documents(docs, bpe.default_vocabulary(), capacity=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        ids = [*tool.encode(text or "", add_special_tokens=False).ids, 1]
        cuts = range(0, len(ids), 64)
        assert sorted(pieces[doc_id]) == [(k, len(ids[k : k + 64]), zlib.crc32(np.array(ids[k : k + 64], "<u4").tobytes())) for k in cuts]
    for members in sequences.values():
        members.sort()
        assert [x for x, _ in members] == [sum(n for _, n in members[:k]) for k in range(len(members))]
        assert sum(n for _, n in members) <= 64


def test_rule_counts(docs, rows):
    found = {r.doc_id: r for r in quality_rules.quality_rules(docs.selectExpr("*", "'en' lang")).collect()}
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often, marks = Counter(windows), set()
        for k, window in enumerate(windows):
            marks.update(range(k, k + 3) if often[window] > 1 else ())
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(marks))
        assert r.base_failed == (len(words) < 50 or 2 * len(marks) > len(words))


def test_languages_and_quality_on_held_out_texts(spark):
    # Texts made up for the test from two small vocabularies, one of them with junk between the words.
    rng = random.Random(5)
    spoken = {"aa": ["moro", "tila", "kemu", "saro"], "bb": ["xiqu", "wyzz", "quix", "zywu"]}
    rows = []
    for k in range(400):
        lang, junk = ("aa", "bb")[k % 2], k % 5 == 0
        words = [rng.choice(spoken[lang]) + ("###" if junk else "") for _ in range(80)]
        rows.append((k, " ".join(words), lang, int(not junk)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    known = table.where("doc_id < 300")
    languages = language.learn_languages(known, bpe.default_vocabulary())
    odd = spark.createDataFrame([(900, None), (901, "123 !")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(table.select("doc_id", "text").union(odd), languages, bpe.default_vocabulary()).collect()}
    assert all(found[k] == lang for k, _, lang, _ in rows) and found[900] == found[901] == "und"
    scores = {r.doc_id: r.score for r in quality_model.score_quality(table, known.select("doc_id", "quality")).collect()}
    held_out = [(scores[k], good) for k, _, _, good in rows[300:]]
    assert min(s for s, good in held_out if good) > max(s for s, good in held_out if not good)


def test_secrets_are_found_and_masked(spark):
    # Credentials invented for the test.
    secret = [f'run with token = "{zlib.crc32(b"%d" % k):08x}{k:08x}ab12cd34ef56" now' for k in range(20)]
    plain = [f"card {4000000000000000 + k} and no more" for k in range(20)]
    docs = spark.createDataFrame([*enumerate([*secret, *plain, None, ""])], "doc_id long, text string")
    found = secret_scan.scan_secrets(docs)
    verdicts = {r.doc_id: r.is_secret for r in found.collect()}
    assert verdicts == {k: k < 20 for k in range(40)}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs, found).collect()}
    assert all(masked[k] == 'run with token = "[secret]" now' for k in range(20)) and masked[25] == plain[5] and len(masked) == 42


def test_empty_table(spark, docs):
    empty = docs.where("false")
    assert passages.remove_repeated_passages(empty).isEmpty() and repeats.remove_repeated_strings(empty).isEmpty()
    assert near_duplicates.near_duplicates(empty).isEmpty() and packing.pack_documents(empty, bpe.default_vocabulary()).isEmpty()
    assert quality_rules.quality_rules(empty.selectExpr("*", "'en' lang")).isEmpty() and secret_scan.scan_secrets(empty).isEmpty()
    assert quality_model.score_quality(empty, empty.selectExpr("doc_id", "1 quality")).isEmpty()
    assert os.path.exists(bpe.default_vocabulary())
