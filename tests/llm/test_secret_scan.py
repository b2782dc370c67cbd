"""Candidate credentials, and how well the forest tells them from other values; all credentials are invented."""

import random

import pytest

from hazewatch.llm import secret_scan

SCHEMA = "doc_id long, text string, name string, value int"


def _key(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789") for _ in range(rng.randint(20, 40))) + "7"


@pytest.mark.parametrize(
    ("text", "name", "value"),
    [
        ('set password = "hunter2!x" here', "password", "hunter2!x"),
        ('{"api_key": "Zk39fjQ0d8Lm22PqXy71"}', "api_key", "Zk39fjQ0d8Lm22PqXy71"),
        ("db_password='a$c…#9 f'", "password", "a$c…#9 f"),
        ("password=short1 and more", "password", "short1"),
        ("plain 9f8e7d6c5b4a39281706 run", "", "9f8e7d6c5b4a39281706"),
    ],
)
def test_candidates(spark, text, name, value):
    found = secret_scan.findings(spark.createDataFrame([(1, text, "x", 1), (2, "no such thing: here", "x", 1)], SCHEMA), "doc_id", "text")
    assert [(r.id, r.name, r.value) for r in found.collect()] == [(1, name, value)]


def test_held_out_findings_are_told_apart(spark):
    rng = random.Random(4)
    rows, truth = [], {}
    for k in range(600):
        secret = k % 2 == 0
        value = _key(rng) if secret else f"/{rng.choice(['usr', 'home', 'data'])}/share/reports/{rng.randint(2000, 2030)}/summary-{k}"
        # One in ten values stands under the wrong kind of name.
        named = secret != (k % 20 in (6, 7))
        rows.append((k, f"here {'token' if named else 'folder'} = {value} stands", "x", 1))
        truth[k] = secret
    found = {r.doc_id: r.is_secret for r in secret_scan.scan_secrets(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()}
    assert found.keys() == truth.keys()
    right = sum(found[k] and truth[k] for k in truth)
    assert right / sum(found.values()) >= 0.95 and right / sum(truth.values()) >= 0.95
    # The forest overturned names: paths kept as tokens, and keys under other names.
    assert sum(found[k] == truth[k] for k in truth if k % 20 in (6, 7)) >= 50


def test_given_labels_are_used(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(k, _key(rng) if k % 2 else f"id-{k:020d}", "x", 1) for k in range(200)], SCHEMA)
    labelled = secret_scan.findings(docs.where("doc_id < 100"), "doc_id", "text").selectExpr("*", "double(id % 2) as label")
    found = secret_scan.scan_secrets(docs.where("doc_id >= 100"), labelled).collect()
    assert len(found) == 100 and all(r.is_secret == bool(r.doc_id % 2) for r in found)
