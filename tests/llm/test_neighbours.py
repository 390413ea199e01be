"""The block matrix join against brute force."""

import numpy as np
from pyspark.sql import functions as F

from churnforge.llm.neighbours import nearest


def test_exact_with_ties_copies_and_odd_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(700, 12)).astype(np.float32)
    vectors[100:180] = vectors[0]
    vectors[200:220] = np.round(vectors[200:220])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] * 12), (1004, [float("inf")] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows + [(*o, "y") for o in odd], "vec_id long, embedding array<float>, score string")
    found = {}
    for r in nearest(table, F.col("vec_id") % 10 == 0, k=7, block_rows=50).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    exact = vectors.astype(float) @ vectors.astype(float).T
    assert sorted(found) == list(range(0, 700, 10))
    for query, got in found.items():
        scores = np.round(exact[query], 9)
        best = sorted((i for i in range(700) if i != query), key=lambda i: (-scores[i], i))[:7]
        assert [v for _, v, _ in sorted(got)] == best and [r for r, _, _ in sorted(got)] == list(range(1, 8))
        assert np.allclose([s for _, _, s in sorted(got)], exact[query][best])


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (20, [1.0, 1.0]), (3, [2.0, 0.0])], "vec_id long, embedding array<float>")
    rows = sorted(tuple(r) for r in nearest(table, F.col("vec_id") % 20 == 0).collect())
    assert rows == [(0, 1, 3, 2.0), (0, 2, 20, 1.0), (20, 1, 3, 2.0), (20, 2, 0, 1.0)]
    assert nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
