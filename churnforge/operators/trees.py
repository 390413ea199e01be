"""Trees, random forests and boosted trees on binned features, for many settings at once.

Spark bins the features at approximate quantiles and deals the rows to blocks of
bounded size. A piece of work is one block under one setting; it grows all folds, or
many trees, in the same passes over the block's rows. Settings that differ in their
number of trees only are one piece of work, scored after each number. All rows take
part: a fitted model holds the trees of every block, and a score is their mean.

Trees grow a level at a time, or, with a limit on leaves, by the best split first.
A split is a feature and the set of its bins that go left, so a categorical
feature's levels are grouped instead of ordered.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.scratch import scratch_table

BINS = 32
BLOCK_ROWS = 100_000
PAIRS = 250_000  # pairs of a row and a tree that grow together, about
BATCH_TREES = 50  # at most
FEW_ROWS = 5_000
FOLD_PARTS = 5  # tasks that share the folds of a block of more rows, at most
FOREST_PARTS = 16  # tasks that share a fitted forest's trees on such a block, at most
CELLS = 3_000_000  # sums per node, feature and bin that are held at a time, about
JOINT_BINS = 1024  # combinations of bins that are summed at once, at most
PACKED = 2.0**26  # above the rows of a batch of trees, times the features drawn
EXACT = 52  # bits of a sum that holds a count of rows and their second derivatives
ROUNDING = 1e-6  # of sums that come from taking one sum from another
LEAST_GAIN = 1e-9
LEAST_CURVATURE = 1.0  # sum of second derivatives that each side of a boosted split needs
PENALTY = 1.0  # on the squared leaf values of boosted trees


@dataclass(frozen=True)
class TreeRule:
    """How trees grow, apart from their number. ``family`` is tree, forest or boosted."""

    family: str
    criterion: str = "gini"
    max_depth: int | None = None
    max_leaves: int | None = None
    least_split: int = 2
    least_leaf: int = 1
    rate: float = 0.1
    subsample: float = 1.0


@dataclass
class Nodes:
    """Nodes of several trees. An inner node's rows go to ``child`` if ``left`` has their bin's bit, else to the next."""

    tree: np.ndarray
    feature: np.ndarray
    left: np.ndarray
    child: np.ndarray  # -1 for a leaf
    value: np.ndarray
    gain: np.ndarray
    depth: np.ndarray
    held: np.ndarray  # rows, or their weight

    def __add__(self, other: Nodes) -> Nodes:
        return Nodes(*(np.concatenate(pair) for pair in zip(vars(self).values(), vars(other).values())))


def _worth(rule: TreeRule, sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What a group of rows adds to the fit when it gets a leaf of its own."""
    if rule.family == "boosted":
        return sums * sums / (weights + PENALTY)
    if rule.criterion == "entropy":
        share = sums / np.maximum(weights, 1e-12)
        rest = 1 - share
        return weights * (share * np.log(np.maximum(share, 1e-12)) + rest * np.log(np.maximum(rest, 1e-12)))
    return sums * sums / np.maximum(weights, 1e-12)


def _first_splits(nodes: Nodes, limit: int, trees: int) -> np.ndarray:
    """Marks the nodes that split when each tree splits its best leaf first, up to ``limit`` leaves.

    A node that isn't among them stays out when more of the tree is known.
    """
    chosen = nodes.gain > LEAST_GAIN
    for tree in np.flatnonzero(np.bincount(nodes.tree[chosen], minlength=trees) >= limit):
        chosen[nodes.tree == tree] = False
        gain, children = nodes.gain.tolist(), nodes.child.tolist()
        leaves = [(-gain[tree], tree)]  # the first nodes are the roots
        for _ in range(limit - 1):
            node = heapq.heappop(leaves)[1]
            chosen[node] = True
            child = children[node]
            for new in (child, child + 1) if child >= 0 else ():
                if gain[new] > LEAST_GAIN:
                    heapq.heappush(leaves, (-gain[new], new))
            if not leaves:
                break
    return chosen


def _cut_back(nodes: Nodes, splits: np.ndarray) -> np.ndarray:
    """The node in which a row of each node ends if only nodes marked in ``splits`` split."""
    end = np.arange(len(nodes.tree))
    levels = np.searchsorted(nodes.depth, np.arange(nodes.depth[-1] + 2))
    for first, last in zip(levels[:-1], levels[1:]):
        inner = first + np.flatnonzero(nodes.child[first:last] >= 0)
        stays = (end[inner] != inner) | ~splits[inner]
        for child in (nodes.child[inner[stays]], nodes.child[inner[stays]] + 1):
            end[child] = end[inner[stays]]
    return end


class _Grower:
    """Grows trees over one block of binned rows.

    With ``counted``, the second column of sums holds counts of rows and second derivatives in one number:
    a row counts as ``row_unit``, and its second derivative is a whole number of ``curvature_unit``.
    """

    def __init__(self, bins: np.ndarray, categorical: int | None, rule: TreeRule, rng: np.random.Generator, counted: bool = False):
        self.bins, self.rule, self.rng, self.counted = bins, rule, rng, counted
        bits = len(bins).bit_length()
        self.row_unit, self.curvature_unit = 2.0 ** (EXACT - bits), 2.0 ** (2 * bits - 1 - EXACT)
        self.size = int(bins.max(initial=0)) + 1
        features = bins.shape[1]
        self.drawn = max(1, round(features**0.5)) if rule.family == "forest" else features
        self.categorical = categorical if self.drawn == features else None  # a forest orders levels like numbers
        if self.drawn == features:
            self.alone = self._codes(1)
            self.few = len(bins) <= FEW_ROWS  # summing less of them saves nothing
            self.joint = self.alone if self.few else self._codes(JOINT_BINS)

    def _codes(self, most: int) -> list[tuple[np.ndarray, list[int], list[int]]]:
        """(code of each row, features, their sizes) for groups of features with up to ``most`` combinations of bins."""
        sizes, groups = self.bins.max(axis=0, initial=0).astype(int) + 1, []
        for feature in np.argsort(sizes, kind="stable").tolist():
            if groups and np.prod(sizes[groups[-1]]) * sizes[feature] <= most:
                groups[-1].append(feature)
            else:
                groups.append([feature])
        return [(np.ravel_multi_index(tuple(self.bins[:, g].T.astype(int)), sizes[g]).astype(np.uint16), g, sizes[g].tolist()) for g in groups]

    def _sums(self, slot, row, columns, nodes: int) -> np.ndarray:
        """Sums of the columns for each node, feature and bin. Large nodes are summed for several features at once."""
        tables = np.zeros((len(columns), nodes, self.bins.shape[1], self.size))
        for code, features, sizes in self.joint if len(slot) > JOINT_BINS * nodes else self.alone:
            width = int(np.prod(sizes))
            cells = (code[row] if isinstance(row, slice) else code.take(row)).astype(np.intp)
            if nodes > 1:
                cells += slot * width
            sums = np.stack([np.bincount(cells, column, nodes * width) for column in columns]).reshape(-1, nodes, *sizes)
            for axis, feature in enumerate(features):
                rest = tuple(a + 2 for a in range(len(features)) if a != axis)
                tables[:, :, feature, : sizes[axis]] = sums.sum(axis=rest) if rest else sums
        return tables

    def _parted(self, sums: np.ndarray) -> np.ndarray:
        """Sums with weights and counts in columns of their own."""
        if not self.counted:
            return sums
        counts = np.floor(sums[1] / self.row_unit)
        return np.stack([sums[0], (sums[1] - counts * self.row_unit) * self.curvature_unit, counts])

    def _best_splits(self, tables: np.ndarray):
        """(gain, feature, bins that go left, sums of the left side) of the best split of each node."""
        tables, nodes, size = self._parted(tables), tables.shape[1], self.size
        if size == 1:  # every feature is constant
            return np.full(nodes, -1.0), np.zeros(nodes, int), np.zeros(nodes, int), np.zeros((len(tables), nodes))
        if self.categorical is not None:  # group levels: order them by their mean first
            mean = tables[0, :, self.categorical] / np.maximum(tables[1, :, self.categorical], 1e-12)
            levels = np.argsort(mean, axis=1, kind="stable")
            tables = tables.copy()
            tables[:, :, self.categorical] = np.take_along_axis(tables[:, :, self.categorical], levels[None], axis=2)
        lower = np.cumsum(tables, axis=3)
        total, lower = lower[:, :, :1, -1:], lower[..., :-1]
        upper = total - lower
        gain = _worth(self.rule, *lower[:2]) + _worth(self.rule, *upper[:2]) - _worth(self.rule, *total[:2])
        least = LEAST_CURVATURE if self.rule.family == "boosted" and len(tables) == 2 else self.rule.least_leaf
        gain[(lower[-1] < least - ROUNDING) | (upper[-1] < least - ROUNDING)] = -1
        gain = gain.reshape(nodes, -1)
        best = gain.argmax(axis=1)
        feature, cut = np.divmod(best, size - 1)
        left = (2 << cut) - 1
        if self.categorical is not None:
            grouped = np.where(np.arange(size) <= cut[:, None], 1 << levels, 0).sum(axis=1)
            left = np.where(feature == self.categorical, grouped, left)
        return gain[np.arange(nodes), best], feature, left, lower[:, np.arange(nodes), feature, cut]

    def _best_drawn_splits(self, slot, row, sums, weights, nodes: int):
        """The same among features drawn for each node. Only bins that hold rows of the node are looked at."""
        size, wide = self.size, self.drawn
        picked = np.argpartition(self.rng.random((nodes, self.bins.shape[1])), wide, axis=1)[:, :wide]
        both = weights + sums * PACKED  # whole numbers, so one sum holds two
        cells = (slot[:, None] * wide + np.arange(wide)) * size + self.bins[row[:, None], picked[slot]]
        table = np.bincount(cells.ravel(), np.repeat(both, wide), nodes * wide * size)
        total = np.bincount(slot, both, nodes)
        cell = np.flatnonzero(table)
        column, cut = np.divmod(cell, size)
        node = column // wide
        before = (np.cumsum(total) - total)[node] * wide + total[node] * (column - node * wide)
        lower = np.cumsum(table[cell]) - before

        def parts(packed):
            positive = np.floor(packed / PACKED)
            return positive, packed - positive * PACKED

        low, high = parts(lower), parts(total[node] - lower)
        gain = _worth(self.rule, *low) + _worth(self.rule, *high) - _worth(self.rule, *parts(total))[node]
        gain[(low[1] < self.rule.least_leaf) | (high[1] < self.rule.least_leaf)] = -1
        best = np.maximum.reduceat(gain, np.searchsorted(node, np.arange(nodes)))
        first, top = np.zeros(nodes, int), np.flatnonzero(gain == best[node])[::-1]
        first[node[top]] = top  # of equal ones, the first
        feature = picked[np.arange(nodes), column[first] - np.arange(nodes) * wide]
        return best, feature, (2 << cut[first]) - 1, np.stack([part[first] for part in low])

    def _family(self, slot, pairs, row, columns, held, able, parents) -> np.ndarray:
        """Sums of new leaves, two to a parent: the smaller one is summed, the other one has the rest.

        Two leaves of which neither is able to split are left out.
        """
        if parents is None and len(held) == 1 and len(row) == len(self.bins):  # the root of one tree over the rows as they lie
            first = slice(len(pairs))
            return self._sums(slot, first, [c[first] for c in columns], 1)
        if parents is None or self.few:
            return self._sums(slot, row.take(pairs), [c.take(pairs) for c in columns], len(held))
        busy = np.flatnonzero(able[::2] | able[1::2])
        small = 2 * busy + (held[1::2] < held[::2])[busy]
        place = np.full(len(held), -1)
        place[small] = np.arange(len(small))
        here = place.take(slot)
        some = np.flatnonzero(here >= 0)
        few = pairs.take(some)
        tables = np.empty((len(columns), len(held), *parents.shape[2:]))
        sums = self._sums(here.take(some), row.take(few), [c.take(few) for c in columns], len(small))
        tables[:, small], tables[:, small ^ 1] = sums, parents[:, busy] - sums
        return tables

    def _nodes(self, slot, pairs, row, columns, totals, tree, depth, parents=None) -> tuple[Nodes, np.ndarray, np.ndarray | None]:
        """New leaves, each with the best split it could get, the sums of its left side, and all sums by feature and bin if these are few.

        ``slot`` is the leaf of each of the ``pairs``, ``totals`` holds the leaves' sums, and ``parents`` those of the
        nodes they come from by feature and bin.
        """
        rule, many, boosted = self.rule, len(tree), self.rule.family == "boosted"
        (total, weight, *counts), lefts = totals, np.zeros_like(totals)
        able = np.ones(many, bool) if rule.max_depth is None else depth < rule.max_depth
        held = counts[0] if counts else weight
        if not boosted:
            able = able & (total > 0) & (total < weight)
        least = max(rule.least_split, 2 * rule.least_leaf) if counts or not boosted else 2 * LEAST_CURVATURE
        able = able & (held >= least - ROUNDING)
        value = total / np.maximum(weight + (PENALTY if boosted else 0), 1e-12)
        found = Nodes(tree, np.zeros(many, int), np.zeros(many, int), np.full(many, -1), value, np.full(many, -1.0), depth, held)
        open_ones, step = np.flatnonzero(able), max(1, CELLS // (self.drawn * self.size))
        if self.drawn == self.bins.shape[1] and many <= step and len(open_ones):
            tables = self._family(slot, pairs, row, columns, held, able, parents)
            best = self._best_splits(tables if len(open_ones) == many else tables[:, open_ones])
            found.gain[open_ones], found.feature[open_ones], found.left[open_ones], lefts[:, open_ones] = best
            return found, lefts, tables
        for at in range(0, len(open_ones), step):
            chosen, place = open_ones[at : at + step], np.full(many, -1)
            place[chosen] = np.arange(len(chosen))
            here = place[slot]
            some = np.flatnonzero(here >= 0)
            here, few = here[some], pairs[some]
            if self.drawn < self.bins.shape[1]:
                best = self._best_drawn_splits(here, row[few], columns[0][few], columns[1][few], len(chosen))
            else:
                best = self._best_splits(self._sums(here, row[few], [c[few] for c in columns], len(chosen)))
            found.gain[chosen], found.feature[chosen], found.left[chosen], lefts[:, chosen] = best
        return found, lefts, None

    def grow(self, row, tree, columns, trees: int, teaching: int) -> tuple[Nodes, np.ndarray]:
        """The trees over pairs of a row and a tree, and the leaf each pair ends in.

        The columns are sums and weights. Pairs after the first ``teaching`` ones are only led along.
        """
        limit, flat = self.rule.max_leaves, self.bins.ravel()
        first = row * self.bins.shape[1]
        live, slot = np.arange(len(row)), tree  # pairs in the newest leaves, and which of these
        at = slot.copy()
        totals = self._parted(np.stack([np.bincount(tree[:teaching], c[:teaching], trees) for c in columns]))
        nodes, lefts, tables = self._nodes(slot[:teaching], live[:teaching], row, columns, totals, np.arange(trees), np.zeros(trees, int))
        fresh = np.arange(trees)
        while True:
            chosen = nodes.gain[fresh] > LEAST_GAIN if limit is None else _first_splits(nodes, limit, trees)[fresh]
            split = fresh[chosen]
            if not len(split):
                break
            known = len(nodes.tree)
            nodes.child[split] = known + 2 * np.arange(len(split))
            if len(split) < len(fresh):
                moves = np.flatnonzero(chosen.take(slot))
                live, slot = live.take(moves), (np.cumsum(chosen) - 1).take(slot.take(moves))
            cell = nodes.feature[split].take(slot)
            cell += first if len(live) == len(first) else first.take(live)
            goes_left = (nodes.left[split, None] >> np.arange(self.size) & 1).ravel()
            side = slot * self.size
            side += flat.take(cell)
            slot = 2 * slot
            slot += 1 - goes_left.take(side)
            at[live] = slot + known
            taught, owner = int(np.searchsorted(live, teaching)), np.repeat(split, 2)
            parents = None if tables is None else tables[:, chosen]
            lefts, totals = lefts[:, chosen], totals[:, chosen]
            totals = np.stack([lefts, totals - lefts], axis=2).reshape(len(totals), -1)
            more, lefts, tables = self._nodes(slot[:taught], live[:taught], row, columns, totals, nodes.tree[owner], nodes.depth[owner] + 1, parents)
            nodes += more
            fresh = np.arange(known, len(nodes.tree))
        if limit is not None:
            end = _cut_back(nodes, _first_splits(nodes, limit, trees))
            kept = end == np.arange(len(end))
            place = np.cumsum(kept) - 1
            nodes.child = np.where((nodes.child >= 0) & kept[nodes.child], place[nodes.child], -1)
            nodes, at = Nodes(*(column[kept] for column in vars(nodes).values())), place[end].take(at)
        return nodes, at


def _grown(rule: TreeRule, bins: np.ndarray, categorical: int | None, label: np.ndarray, training: np.ndarray, seed: int) -> Iterator[tuple[Nodes, np.ndarray]]:
    """Trees without end, in batches: (nodes, leaves for batch x fold x row). ``training`` (folds x rows) marks each fold's rows.

    Node values already hold the learning rate. The first trees are the same however many are taken.
    A forest leads only rows along that it has drawn or that aren't for training.
    """
    (folds, rows), rng = training.shape, np.random.default_rng(seed)
    if rule.family == "boosted":
        order = np.argsort(~training.ravel(), kind="stable")  # pairs of a fold and a row, those for training first
        fold, row = np.divmod(order, rows)
        margin, truth, teaching = start_margin(label, training)[fold], label[row], int(training.sum())
        origin, counted = row, rule.least_leaf > 1 or rule.least_split > 2
        if folds == 1:  # lay the rows in that order, too
            bins, row = bins[row], np.arange(rows)
        grower = _Grower(bins, categorical, rule, rng, counted)
        while True:
            share = 1 / (1 + np.exp(-margin))
            slope, curvature = truth - share, share * (1 - share)
            if counted:
                curvature = np.rint(curvature / grower.curvature_unit) + grower.row_unit
            if rule.subsample < 1:
                drawn = (rng.random(rows) < rule.subsample).take(origin)
                slope, curvature = slope * drawn, curvature * drawn
            nodes, at = grower.grow(row, fold, [slope, curvature], folds, teaching)
            nodes.value *= rule.rate
            margin += nodes.value.take(at)
            leaves = np.empty_like(at)
            leaves[order] = at
            yield nodes, leaves.reshape(1, folds, rows)
    grower = _Grower(bins, categorical, rule, rng)
    batch = int(np.clip(PAIRS // max(folds * rows, 1), 1, BATCH_TREES))
    while True:
        times = np.ones((batch, 1, rows)) if rule.family == "tree" else rng.poisson(1.0, (batch, 1, rows)).astype(float)
        weights = (times * training).ravel()
        pair = np.concatenate([np.flatnonzero(weights > 0), np.flatnonzero((weights == 0) & np.tile(~training.ravel(), batch))])
        tree, row = np.divmod(pair, rows)
        weights = weights[pair]
        nodes, at = grower.grow(row, tree, [weights * label[row], weights], batch * folds, int((weights > 0).sum()))
        leaves = np.zeros(batch * folds * rows, int)
        leaves[pair] = at
        yield nodes, leaves.reshape(batch, folds, rows)


def start_margin(label: np.ndarray, training: np.ndarray) -> np.ndarray:
    """Log odds of the label among each fold's training rows, with half a row of each class added."""
    positive, every = (training * label).sum(axis=1), training.sum(axis=1)
    return np.log((positive + 0.5) / (every - positive + 0.5))


def staged_scores(
    rule: TreeRule, bins, categorical, label, fold, numbers: Sequence[int], seed: int, held_out: Sequence[int] | None = None
) -> dict[int, np.ndarray]:
    """Each row's probability from the model fitted on the other folds, after each of the given numbers of trees.

    With ``held_out``, only the rows of these folds are scored.
    """
    found = scores_by_least_split(rule, [rule.least_split], bins, categorical, label, fold, numbers, seed, held_out)
    return {number: scores for (_, number), scores in found.items()}


def scores_by_least_split(rule: TreeRule, least: Sequence[int], bins, categorical, label, fold, numbers, seed, held_out=None) -> dict[tuple[int, int], np.ndarray]:
    """Staged scores for several least numbers of rows that a node needs to split, by (least number, number of trees).

    Where a node may not split, its tree is the same up to there. So the trees grow
    once, under the smallest number, and are cut back for the others. Boosted trees
    depend on the scores of earlier ones and take one number only.
    """
    folds = np.unique(fold) if held_out is None else np.asarray(held_out)
    rows = np.flatnonzero(np.isin(fold, folds))
    training, own = folds[:, None] != fold, (np.searchsorted(folds, fold[rows]), rows)
    base = start_margin(label, training)[own[0]]
    found, totals, done = {}, {number: np.zeros(len(rows)) for number in least}, 0
    for nodes, batch in _grown(replace(rule, least_split=min(least)), bins, categorical, label, training, seed):
        values = {n: nodes.value if n == min(least) else nodes.value[_cut_back(nodes, nodes.held >= n)] for n in least}
        for leaves in batch:
            ends, done = leaves[own], done + 1
            for number, total in totals.items():
                total += values[number][ends]
                if done in numbers:
                    found[number, done] = 1 / (1 + np.exp(-base - total)) if rule.family == "boosted" else total / done
            if done >= max(numbers):
                return found


def fitted_trees(rule: TreeRule, bins, categorical, label, trees: int, seed: int) -> tuple[float, Nodes]:
    """(start value, nodes) of a model fitted on all rows of a block."""
    training = np.ones((1, len(label)), bool)
    parts, done, known = [], 0, 0
    for nodes, batch in _grown(rule, bins, categorical, label, training, seed):
        kept = nodes.tree < trees - done  # a batch may hold more trees than are left to grow
        place = np.cumsum(kept) - 1 + known
        nodes.child = np.where(nodes.child < 0, -1, place[nodes.child])
        parts.append(Nodes(*(column[kept] for column in vars(nodes).values())))
        done, known = done + len(batch), known + int(kept.sum())
        if done >= trees:
            start = float(start_margin(label, training)[0]) if rule.family == "boosted" else 0.0
            return start, Nodes(*(np.concatenate(c) for c in zip(*(vars(p).values() for p in parts))))


# ---- on Spark ----------------------------------------------------------------


def bin_edges(rows: DataFrame, features: str, levels: int | None = None) -> list[list[float]]:
    """Edges of at most ``BINS`` bins for each feature, at approximate quantiles. ``levels``: size of a categorical last feature."""
    x = F.col(features)
    width = rows.select(F.size(x)).first()[0]
    shares = [i / (BINS - 1) for i in range(BINS - 1)]
    found = rows.agg(*[F.percentile_approx(x[i], shares, 10_000) for i in range(width)]).first()
    edges = [sorted(set(quantiles)) for quantiles in found]
    if levels is not None and levels <= BINS:
        edges[-1] = [float(i) for i in range(levels - 1)]
    return edges


def binned(values: np.ndarray, edges: list[list[float]]) -> np.ndarray:
    """Bin numbers of feature values: how many of the feature's edges lie below."""
    return np.stack([np.searchsorted(some, values[:, i]) for i, some in enumerate(edges)], axis=1).astype(np.uint8)


def feature_matrix(column) -> np.ndarray:
    """An Arrow column of equally long number lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed_blocks(rows: DataFrame, key: str, label: str, features: str, edges: list[list[float]], fold: str | None = None) -> DataFrame:
    """(block, bins, labels, folds): the rows of each block as bytes, in order of ``key``, written to a table."""
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    chosen = rows.select(
        F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"), F.col(key).alias("key"),
        F.col(label).cast("int").alias("label"), (F.col(fold) if fold else F.lit(0)).cast("int").alias("fold"), F.col(features).alias("x"),
    )

    def pack(batches):
        parts = [(b.column("block")[0].as_py(), binned(feature_matrix(b.column("x")), edges), *(b.column(c).to_numpy().astype(np.uint8) for c in ("label", "fold"))) for b in batches if len(b)]
        if parts:
            numbers, *columns = zip(*parts)
            yield pa.RecordBatch.from_arrays([pa.array([numbers[0]], pa.int32()), *(pa.array([np.concatenate(c).tobytes()], pa.binary()) for c in columns)], ["block", "bins", "labels", "folds"])

    dealt = chosen.repartitionById(blocks, "block").sortWithinPartitions("key")
    return scratch_table(dealt.mapInArrow(pack, "block int, bins binary, labels binary, folds binary"), "training_blocks")


def _unpacked(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    labels, folds = (np.frombuffer(row[c], np.uint8) for c in ("labels", "folds"))
    return np.frombuffer(row["bins"], np.uint8).reshape(len(labels), -1), labels.astype(float), folds


def _needed_limits(rule: TreeRule) -> TreeRule:
    """The same rule without a limit that the other one makes needless: a tree of 6 leaves is 5 deep at most."""
    if rule.max_depth is None or rule.max_leaves is None:
        return rule
    if rule.max_leaves >= 2**rule.max_depth:
        return replace(rule, max_leaves=None)
    return replace(rule, max_depth=None) if rule.max_depth >= rule.max_leaves - 1 else rule


def cross_validated_scores(blocks: DataFrame, settings: Sequence[tuple[TreeRule, int]], categorical: int | None, seed: int) -> DataFrame:
    """(candidate, fold, is_churn, probability) for every row and setting: a rule and a number of trees.

    A row is scored by the model of its block that hasn't seen its fold. Settings that
    differ in the number of trees only grow together. So do those of single trees
    and forests that differ in the least number of rows to split. The folds of
    a large block are separate work.
    """
    together: dict[TreeRule, dict[tuple[int, int], list[int]]] = {}
    for candidate, (rule, trees) in enumerate(settings):
        rule = _needed_limits(rule)
        shared = rule if rule.family == "boosted" else replace(rule, least_split=0)
        together.setdefault(shared, {}).setdefault((rule.least_split, trees), []).append(candidate)
    # The longest work goes first, so that no core is left with it in the end.
    rules = sorted(together, key=lambda rule: -max(trees for _, trees in together[rule]) * min(rule.max_depth or 12, 12))
    count, largest = blocks.agg(F.count(F.lit(1)), F.max(F.length("labels"))).first()
    parts = FOLD_PARTS if (largest or 0) > FEW_ROWS else 1
    pieces = [(rule, part) for rule in rules for part in range(parts)]
    work = blocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(pieces) - 1))).alias("piece"))
    dealt = work.repartitionById(len(pieces) * max(1, count), F.col("piece") * count + F.col("block"))

    def score(frames):
        for frame in frames:
            for _, row in frame.iterrows():
                rule, part = pieces[row["piece"]]
                bins, label, fold = _unpacked(row)
                held_out = np.unique(fold)[part::parts]
                if not len(held_out):
                    continue
                asked, mine = together[rule], np.isin(fold, held_out)
                least, numbers = sorted({least for least, _ in asked}), {trees for _, trees in asked}
                scores = scores_by_least_split(rule, least, bins, categorical, label, fold, numbers, seed, held_out)
                for setting, candidates in asked.items():
                    for candidate in candidates:
                        yield pd.DataFrame({"candidate": candidate, "fold": fold[mine].astype(int), "is_churn": label[mine].astype(int), "probability": scores[setting]})

    return dealt.mapInPandas(score, "candidate int, fold int, is_churn int, probability double")


TREE_TABLE = "block int, node int, depth int, feature int, left long, child int, value double, start double"


def fitted_nodes(blocks: DataFrame, rule: TreeRule, trees: int, categorical: int | None, seed: int) -> DataFrame:
    """The nodes of a model fitted on all blocks. A score is the sum of the leaf values of all trees and each block's ``start``.

    A forest's trees are dealt to the blocks, and those of a large block to several
    tasks, each of which counts as a block of its own in the result. Boosted trees depend
    on one another, so each block boosts its own, and the model is their mean.
    """
    count, largest = blocks.agg(F.count(F.lit(1)), F.max(F.length("labels"))).first()
    count = max(1, count)
    shared = rule.family == "forest" and (largest or 0) > FEW_ROWS
    parts = max(1, min(FOREST_PARTS, trees // count)) if shared else 1
    tasks, part = count * parts, F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    work = blocks.select("*", part.alias("part")).withColumn("task", F.col("part") * count + F.col("block"))

    def fit(frames):
        for frame in frames:
            for _, row in frame.iterrows():
                bins, label, _ = _unpacked(row)
                own = trees if rule.family == "boosted" else len(range(row["task"], trees, tasks))
                if own:
                    start, nodes = fitted_trees(rule, bins, categorical, label, own, seed + row["task"])
                    models = count if rule.family == "boosted" else trees
                    yield pd.DataFrame({"block": row["task"], "node": np.arange(len(nodes.tree)), "depth": nodes.depth, "feature": nodes.feature,
                                        "left": nodes.left, "child": nodes.child, "value": nodes.value / models, "start": start / models})

    return work.repartitionById(tasks, "task").mapInPandas(fit, TREE_TABLE)
