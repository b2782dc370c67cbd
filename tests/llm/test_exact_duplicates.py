"""Groups of equal texts against direct grouping and reference SQL."""

import os
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hazewatch.llm.exact_duplicates import exact_duplicates
from hazewatch.llm.queries import DUPLICATE_GROUPS_SQL, duplicate_groups
from tests.compare import assert_same, duck

SCHEMA = "doc_id long, text string, place long, group string, size int"


def _rows() -> list[tuple]:
    """Invented texts: one that most rows share, others that begin alike, and odd cases."""
    long = "the same beginning " * 40
    texts = ["shared by many"] * 150 + [None, "", "", " ", "A", "a", long, long + "x", long + "x", long + "y", "é", "é", None]
    return [(k * 37 % 173, text, 1, "g", 2) for k, text in enumerate(texts)]


@pytest.mark.parametrize("slices", [1, 16])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_one_row_of_each_text_stays(spark, with_slices, slices, keep):
    with_slices(slices)
    rows = _rows()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    pick = min if keep == "smallest" else max
    expected = {
        (k, pick(ids), len(ids), k == pick(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for k in ids
    }
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), keep=keep).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected


def test_repeated_and_null_ids_keep_exactly_one_row(spark):
    rows = [(None, "t"), (3, "t"), (3, "t"), (None, "u"), (None, "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact_duplicates(docs, keep="largest").collect()
    assert sorted((r.text_sha256[:2], r.keep_id, r.group_size) for r in found if r.kept) == sorted(
        [(sha256(b"t").hexdigest()[:2], 3, 3), (sha256(b"u").hexdigest()[:2], None, 2)]
    )
    assert sum(r.kept for r in exact_duplicates(docs).collect()) == 2


def test_texts_are_compared_after_normalising(spark):
    docs = spark.createDataFrame([("b", "One  Two"), ("a", "one two"), ("c", "one")], "name string, body string")
    found = exact_duplicates(docs, "name", "body", normalised=F.regexp_replace(F.lower("body"), " +", " "))
    assert {(r["name"], r.keep_id, r.kept) for r in found.collect()} == {("a", "a", True), ("b", "a", False), ("c", "c", True)}


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_match_reference_sql(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_same(duplicate_groups(spark, data_dir), duck(data_dir), DUPLICATE_GROUPS_SQL)
