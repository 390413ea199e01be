"""Tree learners on binned features against plain splits and separate fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnforge.operators import tree_model, trees
from churnforge.operators.trees import TreeRule, fitted_trees, staged_scores


def made_rows(rows=400, features=6, seed=0):
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, 8, (rows, features)).astype(np.uint8)
    label = (((bins[:, 0] > 3) ^ (bins[:, 1] > 5)) | (rng.random(rows) < 0.1)).astype(float)
    return bins, label, rng.integers(0, 5, rows)


def leaves_of(nodes):
    return int((nodes.child < 0).sum())


def test_first_split_is_the_best_one():
    bins, label, _ = made_rows()
    _, nodes = fitted_trees(TreeRule("tree", max_depth=1), bins, None, label, 1, 0)

    def impurity(feature, cut):
        sides = [label[bins[:, feature] <= cut], label[bins[:, feature] > cut]]
        return sum(len(s) * s.mean() * (1 - s.mean()) for s in sides if len(s))

    best = min((impurity(f, c), f, c) for f in range(6) for c in range(7))
    assert impurity(nodes.feature[0], int(nodes.left[0]).bit_length() - 1) == pytest.approx(best[0])
    assert leaves_of(nodes) == 2


def test_categorical_levels_are_grouped():
    bins = np.tile(np.arange(6), 20).astype(np.uint8)[:, None]
    label = np.isin(bins[:, 0], [0, 3, 4]).astype(float)
    _, grouped = fitted_trees(TreeRule("tree"), bins, 0, label, 1, 0)
    _, ordered = fitted_trees(TreeRule("tree"), bins, None, label, 1, 0)
    assert leaves_of(grouped) == 2 and leaves_of(ordered) == 4


@pytest.mark.parametrize("family", ["tree", "forest", "boosted"])
def test_limits_hold(family):
    bins, label, _ = made_rows()
    free = fitted_trees(TreeRule(family), bins, None, label, 1, 0)[1]
    shallow = fitted_trees(TreeRule(family, max_depth=2), bins, None, label, 1, 0)[1]
    few = fitted_trees(TreeRule(family, max_leaves=5), bins, None, label, 1, 0)[1]
    assert leaves_of(free) > 5 == leaves_of(few) and shallow.depth.max() == 2
    large = fitted_trees(TreeRule(family, least_leaf=60, least_split=120), bins, None, label, 1, 0)[1]
    assert 2 <= leaves_of(large) <= 400 // 60


def test_a_limit_on_leaves_keeps_the_most_valuable_splits():
    bins, label, _ = made_rows()
    free = fitted_trees(TreeRule("tree"), bins, None, label, 1, 0)[1]
    few = fitted_trees(TreeRule("tree", max_leaves=3), bins, None, label, 1, 0)[1]
    second = max(free.gain[free.child[0] : free.child[0] + 2])
    assert sorted(few.gain[few.child >= 0])[0] == pytest.approx(min(free.gain[0], second))


@pytest.mark.parametrize("rule", [TreeRule("forest", least_leaf=3), TreeRule("boosted", max_depth=3, subsample=0.6)])
def test_staged_scores_equal_separate_fits(rule):
    bins, label, fold = made_rows()
    together = staged_scores(rule, bins, None, label, fold, [3, 60, 110], 4)
    for number, scores in together.items():
        alone = staged_scores(rule, bins, None, label, fold, [number], 4)[number]
        assert (scores == alone).all() and ((scores >= 0) & (scores <= 1)).all()
    assert ((together[110] > 0.5) == label).mean() > 0.8


def test_held_out_rows_never_teach():
    bins, label, fold = made_rows()
    rule, other = TreeRule("boosted", max_depth=3), label.copy()
    other[fold == 2] = 1 - other[fold == 2]
    same = [staged_scores(rule, bins, None, y, fold, [5], 1)[5][fold == 2] for y in (label, other)]
    assert (same[0] == same[1]).all()


def test_constant_rows_and_labels():
    bins = np.zeros((10, 2), np.uint8)
    for label in (np.ones(10), np.arange(10) % 2.0):
        for family in ("tree", "forest", "boosted"):
            start, nodes = fitted_trees(TreeRule(family), bins, None, label, 3, 0)
            assert (nodes.child < 0).all()


@pytest.mark.parametrize("family", ["forest", "boosted"])
def test_model_over_several_blocks(spark, tmp_path, monkeypatch, family):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(500, 3))
    rows = [(f"k{i}", [*v.tolist(), float(i % 3)], int(v[0] + (i % 3 == 1) > 0.3)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, x array<double>, y int")
    monkeypatch.setattr(trees, "BLOCK_ROWS", 200)
    fit = lambda rows: tree_model.fit_tree_model(rows, TreeRule(family, max_depth=4, rate=0.3), 20, "x", "k", "y", levels=3, seed=1)
    model = fit(df)
    assert model.nodes["block"].unique().to_pylist() == [0, 1, 2]
    scores = lambda model: {r["k"]: r["probability"][1] for r in model.transform(df).collect()}
    first = scores(model)
    assert np.mean([(first[k] > 0.5) == y for k, _, y in rows]) > 0.9
    assert scores(fit(df.orderBy(F.rand(5)))) == first  # neither order nor partitions matter
    model.write().overwrite().save(f"{tmp_path}/model")
    assert scores(tree_model.TreeModel.load(f"{tmp_path}/model")) == first


def test_scores_equal_the_leaf_values(spark, monkeypatch):
    bins, label, _ = made_rows(rows=150)
    df = spark.createDataFrame([(i, b.tolist(), int(y)) for i, (b, y) in enumerate(zip(bins.astype(float), label))], "k int, x array<double>, y int")
    monkeypatch.setattr(tree_model, "PAIRS", 400)  # several steps
    model = tree_model.fit_tree_model(df, TreeRule("tree"), 1, "x", "k", "y")
    groups = {}
    for b, y in zip(bins, label):
        groups.setdefault(tuple(b), []).append(y)
    for r in model.transform(df).collect():  # a tree without limits separates all rows that differ
        assert r["probability"][1] == pytest.approx(np.mean(groups[tuple(int(v) for v in r["x"])]))


def test_a_leaf_limit_equals_splitting_the_best_leaf_first():
    bins, label, _ = made_rows()
    free = fitted_trees(TreeRule("tree"), bins, None, label, 1, 0)[1]
    for limit in (2, 5, 12):
        leaves, gains = [0], []
        for _ in range(limit - 1):
            node = max(leaves, key=lambda n: free.gain[n])
            leaves.remove(node)
            leaves += [free.child[node], free.child[node] + 1]
            gains.append(free.gain[node])
        few = fitted_trees(TreeRule("tree", max_leaves=limit), bins, None, label, 1, 0)[1]
        assert sorted(few.gain[few.child >= 0]) == pytest.approx(sorted(gains)) and leaves_of(few) == limit


def test_one_growth_serves_several_least_splits(monkeypatch):
    bins, label, fold = made_rows()
    grown = []
    real = trees._Grower.grow
    monkeypatch.setattr(trees._Grower, "grow", lambda *args: grown.append(1) or real(*args))
    together = trees.scores_by_least_split(TreeRule("tree"), [2, 30, 90], bins, None, label, fold, [1], 0)
    assert len(grown) == 1
    for least in (2, 30, 90):
        alone = staged_scores(TreeRule("tree", least_split=least), bins, None, label, fold, [1], 0)[1]
        assert (together[least, 1] == alone).all()


@pytest.mark.parametrize("rule", [TreeRule("tree", least_leaf=3), TreeRule("boosted", max_depth=4, subsample=0.7)])
def test_folds_can_be_scored_apart(rule):
    bins, label, fold = made_rows()
    together = staged_scores(rule, bins, None, label, fold, [4], 2)[4]
    for held_out in ([0], [1, 4]):
        assert staged_scores(rule, bins, None, label, fold, [4], 2, held_out)[4] == pytest.approx(together[np.isin(fold, held_out)])


def test_summing_less_gives_the_same_trees(monkeypatch):
    bins, label, _ = made_rows(rows=3000)
    rule = TreeRule("boosted", max_depth=4, max_leaves=9, least_leaf=20, least_split=40)
    plain = fitted_trees(rule, bins, 5, label, 3, 0)[1]
    monkeypatch.setattr(trees, "FEW_ROWS", 0)
    less = fitted_trees(rule, bins, 5, label, 3, 0)[1]
    assert (less.feature == plain.feature).all() and (less.child == plain.child).all()
    assert less.value == pytest.approx(plain.value)


def test_trees_of_a_large_forest_are_shared_among_tasks(spark, monkeypatch):
    rows = spark.range(600).selectExpr("id as k", "int(id % 7 > 3) as y", "array(double(id % 7), double(id % 5)) as x")
    blocks = trees.packed_blocks(rows, "k", "y", "x", trees.bin_edges(rows, "x"))
    monkeypatch.setattr(trees, "FEW_ROWS", 100)
    nodes = trees.fitted_nodes(blocks, TreeRule("forest"), 35, None, 0).toPandas()
    assert nodes.block.nunique() == trees.FOREST_PARTS
    assert (nodes.depth == 0).sum() == 35


def test_leaves_at_the_depth_limit_are_not_summed_again(monkeypatch):
    bins, label, _ = made_rows(6000)
    summed, real, best = [], np.bincount, trees._Grower._best_splits
    monkeypatch.setattr(np, "bincount", lambda *args, **kwargs: summed.append(1) or real(*args, **kwargs))
    monkeypatch.setattr(trees._Grower, "_best_splits", lambda *args: (best(*args), summed.clear())[0])
    start, nodes = fitted_trees(TreeRule("boosted", max_depth=1, least_leaf=20, least_split=40, rate=1.0), bins, None, label, 1, 0)
    assert not summed and leaves_of(nodes) == 2
    share, left = 1 / (1 + np.exp(-start)), nodes.left[0] >> bins[:, nodes.feature[0]] & 1 == 1
    for leaf, rows in ((1, left), (2, ~left)):
        assert nodes.held[leaf] == rows.sum()
        assert nodes.value[leaf] == pytest.approx((label[rows] - share).sum() / (rows.sum() * share * (1 - share) + 1), rel=1e-4)
