"""Repeated passages: ids of other types, carried columns, and texts that keep their layout."""

import pytest

from hazewatch.llm.passages import remove_repeated_passages
from hazewatch.llm.repeats import remove_repeated_strings

PASSAGE = " ".join(f"w{k}" for k in range(24))
ROWS = [
    ("b", f"Before it,\n\n  {PASSAGE} \t after it.\n", "x", 1, "r"),
    ("a", f"{PASSAGE}\n", "y", 2, "s"),
    ("B", f"  {PASSAGE}", "z", 3, "t"),
    (None, None, None, None, None),
    ("c", "", "v", 4, ""),
]
SCHEMA = "name string, text string, lang string, N_words int, removed string"


def test_text_ids_are_ordered_as_text(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = {r.name: r for r in remove_repeated_passages(docs, "name", carry=("lang", "N_words", "removed")).collect()}
    assert {name: r.n_removed for name, r in found.items()} == {"B": 0, "a": 24, "b": 24, None: 0, "c": 0}
    assert found["b"].kept_text == "Before it, after it." and [tuple(x) for x in found["b"].removed] == [(2, 24)]
    assert {name: (r.lang, r.N_words_carried, r.removed_carried) for name, r in found.items()} == {r[0]: r[2:] for r in ROWS}
    assert remove_repeated_passages(docs.limit(0), "name").isEmpty()


def test_numbers_with_clashing_columns(spark):
    docs = spark.createDataFrame([(k, *row[1:]) for k, row in enumerate(ROWS)], SCHEMA.replace("name string", "name long"))
    found = {r.name: r for r in remove_repeated_passages(docs, "name", carry=("N_words", "removed")).collect()}
    assert {name: r.n_removed for name, r in found.items()} == {0: 0, 1: 24, 2: 24, 3: 0, 4: 0}
    assert found[1].N_words_carried == 2 and found[1].removed_carried == "s"
    strings = remove_repeated_strings(docs, "name", length=40, carry=("removed", "lang")).collect()
    assert {(r.name, r.removed_carried, r.lang) for r in strings} == {(k, r[4], r[2]) for k, r in enumerate(ROWS)}


@pytest.mark.parametrize(
    "text, kept",
    [
        (f"Before it,\n\n  {PASSAGE} \t after it.\n", "Before it,\n\n  after it.\n"),
        (f"\n {PASSAGE}", "\n "),
        (f"{PASSAGE}\n\nnext\r\nline ", "next\r\nline "),
        ("short \n\n text\t", "short \n\n text\t"),
        (None, ""),
    ],
)
def test_what_is_left_keeps_its_layout(spark, text, kept):
    docs = spark.createDataFrame([(1, f"{PASSAGE} \n end"), (2, text), (3, "other  text\n")], "doc_id long, text string")
    found = {r.doc_id: r.kept_text for r in remove_repeated_passages(docs, keep_layout=True).collect()}
    assert found == {1: f"{PASSAGE} \n end", 2: kept, 3: "other  text\n"}
