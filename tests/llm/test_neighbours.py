"""Nearest neighbours against brute force."""

import numpy as np

from hazewatch.llm.neighbours import nearest_neighbours


def test_recall_and_exact_scores(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 24))
    vectors[700:900] = vectors[700]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    hits = 0
    for query in range(0, 1500, 100):
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        apart[query] = np.inf
        best = np.lexsort((np.arange(1500), apart))[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert all(score == apart[k] for _, k, score in own)
        hits += len({k for _, k, _ in own} & set(best.tolist()))
    assert hits >= 0.9 * 150 and {r.query_id for r in found} == set(range(0, 1500, 100))


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(k, [1.0, float(k)]) for k in range(4)], "vec_id long, embedding array<double>")
    found = sorted((r.rank, r.vec_id) for r in nearest_neighbours(table, table.where("vec_id = 0")).collect())
    assert found == [(1, 1), (2, 2), (3, 3)]
