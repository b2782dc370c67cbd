"""Texts that share a template but differ otherwise, among near copies."""

import random

from hazewatch.llm import near_duplicates as operator


def test_a_shared_template_makes_no_candidates(spark, monkeypatch):
    # Invented pages: half of each is the same template, the other half its own; some have a near copy.
    rng = random.Random(2)
    template = " ".join(f"t{k}" for k in range(100))
    rows = []
    for k in range(1500):
        own = [f"o{rng.randrange(10**9)}" for _ in range(100)]
        rows.append((k, f"{template} {' '.join(own)}"))
        if k % 100 == 0:
            rows.append((10_000 + k, f"{template} {' '.join([*own[:-3], 'x', 'y', 'z'])}"))
    seen = spark.sparkContext.accumulator(0)
    overlapping = operator._overlapping

    def counted(size, percent):
        roots_of = overlapping(size, percent)

        def count(table):
            seen.add(table.num_rows)
            return roots_of(table)

        return count

    monkeypatch.setattr(operator, "_overlapping", counted)
    found = {r.doc_id: r.component_id for r in operator.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {k: k % 10_000 for k, _ in rows}
    # Only the texts of true pairs are compared in full.
    assert seen.value <= 2 * 2 * 15
