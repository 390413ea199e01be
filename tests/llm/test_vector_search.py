"""The bit-sliced search and the mining of hard negatives against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnforge.llm import bit_sliced, hard_negatives
from churnforge.llm.bit_sliced import BitSlicedIndex, add_bitmaps, top_embedding_scores, top_scores
from churnforge.llm.hard_negatives import AnchorTree, mine_negatives
from tests.llm.tables import assert_same_rows

SCHEMA = "vec_id long, embedding array<float>, label int, score string, stripe int"
ODD = [(1000, None), (1001, [float("nan")] * 8), (1002, [None] * 8), (1003, [float("inf")] * 8), (None, [1.0] * 8), (1004, [])]


def small_table(spark, count=400):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(count, 8)).astype(np.float32) / 4
    vectors[100:220] = vectors[0]  # copies tie
    vectors[220:230] = 0
    labels = [int(n) for n in draw.integers(0, 3, count)]
    rows = [(i, v.tolist(), labels[i], "x", 0) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [(*o, 1, "y", 1) for o in ODD] + [(2000, [9.0] * 8, None, None, None)], SCHEMA)
    return table, vectors.astype(float), np.array(labels)


def test_bitmaps_add_up():
    draw = np.random.default_rng(1)
    columns = [draw.integers(0, 1 << 64, (n, 2), np.uint64) for n in (5, 0, 3, 1)]
    digits = add_bitmaps(columns)
    bits = lambda words: np.unpackbits(words.view(np.uint8), axis=-1).astype(int)
    assert (sum(bits(d) << i for i, d in enumerate(digits)) == sum(bits(c).sum(axis=0) << i for i, c in enumerate(columns) if len(c))).all()


@pytest.mark.parametrize("spread", [3, 1000, 1 << 20])
def test_index_never_loses_a_row(spread):
    draw = np.random.default_rng(spread)
    values, weights = draw.integers(-spread, spread, (150, 6)), draw.integers(-spread, spread, 6)
    rows, scores = BitSlicedIndex(values).contenders(weights, 5, None, np.array([3]))
    exact = values @ weights
    best = sorted((i for i in range(150) if i != 3), key=lambda i: -exact[i])[:5]
    assert set(best) <= set(rows) and 3 not in rows and (scores == exact[rows]).all()


def test_top_scores_with_ties_copies_and_odd_vectors(spark):
    table, vectors, _ = small_table(spark)
    table = table.where("vec_id is null or vec_id <> 2000")
    whole = np.floor(vectors * 1024).astype(int)
    found = {}
    for r in top_scores(table, F.col("vec_id") % 20 == 0, k=7).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 400, 20))
    for query, got in found.items():
        exact = whole @ whole[query]
        best = sorted((i for i in range(400) if i != query), key=lambda i: (-exact[i], i))[:7]
        assert sorted(got) == [(rank, i, exact[i]) for rank, i in enumerate(best, 1)]


def test_few_repeated_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (100, [1.0, 1.0]), (100, [1.0, 1.0]), (3, [2.0, 0.0])], "vec_id long, embedding array<float>")
    rows = sorted(tuple(r) for r in top_scores(table, F.col("vec_id") % 100 == 0, scale=1).collect())
    assert rows == [(0, 1, 3, 2), (0, 2, 100, 1), (0, 3, 100, 1), (100, 1, 3, 2), (100, 2, 0, 1)]
    assert top_scores(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_embedding_scores_match_sql(spark, data_root, folder):
    assert_same_rows(top_embedding_scores(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", bit_sliced.TOP_SCORES_SQL)


def test_tree_bounds_hold():
    draw = np.random.default_rng(2)
    anchors, candidates = draw.normal(size=(30, 4)) * 50 // 1, draw.normal(size=(200, 4)) * 50 // 1
    anchors[5] = anchors[4]
    exact = candidates @ anchors.T
    tree, scored = AnchorTree(anchors), 0
    for anchor, found, scores in tree.scores_in(candidates, lambda anchor: (5000, 7000, np.ones(200, bool))):
        assert (scores == exact[found, anchor]).all()
        assert set(np.flatnonzero((exact[:, anchor] >= 5000) & (exact[:, anchor] <= 7000))) <= set(found)
        scored += len(found)
    assert sorted(tree.order) == list(range(30)) and scored < 30 * 200


def negatives_by_brute_force(vectors, labels, anchors):
    whole, rows = np.floor(vectors * 256).astype(int), []
    for a in anchors:
        score = [int(s) for s in whole @ whole[a]]
        ranked = sorted((i for i in range(len(labels)) if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in ranked if labels[i] == labels[a]][:5]:
            fitting = [i for i in ranked if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            rows += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fitting[:10], 1)]
    return rows


def test_negatives_match_brute_force(spark, monkeypatch):
    table, vectors, labels = small_table(spark)
    expected = negatives_by_brute_force(vectors, labels, range(0, 400, 10))
    assert expected and sorted(map(tuple, mine_negatives(table, F.col("vec_id") % 10 == 0).collect())) == sorted(expected)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)  # several trees
    assert sorted(map(tuple, mine_negatives(table, F.col("vec_id") % 10 == 0).collect())) == sorted(expected)


def test_negatives_of_few_and_no_rows(spark):
    rows = [(0, [4.0], 1), (0, [4.0], 1), (1, [3.0], 1), (2, [2.0], 2), (2, [2.0], 2), (3, [3.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    mined = lambda table: sorted(map(tuple, mine_negatives(table, F.col("vec_id") == 0, scale=1).collect()))
    assert mined(table) == [(0, 1, 1, 2, 12, 8), (0, 1, 2, 2, 12, 8)]
    assert mined(table.where("label = 1")) == mined(table.limit(0)) == []
