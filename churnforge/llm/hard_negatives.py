"""Hard negatives: rows of another label that score close below an anchor's own positives.

Anchors are joined to a spanning tree along short edges. An inner product with a
child differs from the one with its parent by the edge's length times the
candidate's norm at most. So going down the tree, a known score bounds the next one,
and only candidates whose bounds overlap the wanted window of scores are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.llm.passes import against_all, matrix, whole_number_vectors
from churnforge.scratch import scratch_table

SCALE = 256
ANCHOR_ROWS = 1024  # anchors in one tree, about
BOUNDS = 2_000_000  # bounds that a task holds at a time


class AnchorTree:
    """A least spanning tree over anchor vectors, in an order that puts parents first."""

    def __init__(self, anchors: np.ndarray):
        self.anchors = anchors
        count = len(anchors)
        near, link = np.full(count, np.inf), np.zeros(count, int)
        outside = np.ones(count, bool)
        self.order, self.parent, self.edge = [0], np.full(count, -1), np.zeros(count)
        for _ in range(count - 1):
            newest = self.order[-1]
            outside[newest] = False
            distance = ((anchors - anchors[newest]) ** 2).sum(axis=1)
            closer = distance < near
            near[closer], link[closer] = distance[closer], newest
            following = int(np.argmin(np.where(outside, near, np.inf)))
            self.order.append(following)
            self.parent[following], self.edge[following] = link[following], np.sqrt(near[following])

    def scores_in(self, candidates: np.ndarray, window):
        """Yields (anchor, candidate numbers, scores) for all candidates whose score can lie in the anchor's window.

        ``window(anchor)`` returns its least and greatest wanted score and which candidates count.
        """
        norms = np.sqrt((candidates**2).sum(axis=1))
        low, high = np.empty((2, len(self.anchors), len(candidates)))
        for anchor in self.order:
            parent = self.parent[anchor]
            least, greatest, counts = window(anchor)
            if parent < 0:
                low[anchor] = high[anchor] = candidates @ self.anchors[anchor]
            else:
                reach = (self.edge[anchor] * norms) * (1 + 1e-9) + 1e-3
                np.subtract(low[parent], reach, out=low[anchor])
                np.add(high[parent], reach, out=high[anchor])
            open_ones = np.flatnonzero((high[anchor] >= least) & (low[anchor] <= greatest) & counts)
            scores = candidates[open_ones] @ self.anchors[anchor]
            low[anchor, open_ones] = high[anchor, open_ones] = scores
            yield anchor, open_ones, scores


class _Best:
    """The ``k`` highest (score, vec_id) seen so far within a window of scores."""

    def __init__(self, k: int, least: float = -np.inf, greatest: float = np.inf):
        self.k, self.least, self.greatest = k, least, greatest
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.greatest)
        if fits.any():
            scores, ids = np.concatenate((self.scores, scores[fits])), np.concatenate((self.ids, ids[fits]))
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                self.least = self.scores[-1]


def _search(windows, same_label: bool):
    """Task that fills each anchor's ``_Best`` lists, which ``windows(asked table)`` makes, and returns them."""

    def work(asked, batches):
        ids, labels = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
        tree, lists = AnchorTree(matrix(asked["vector"]).astype(float)), windows(asked)
        for batch in batches:
            step = max(1, BOUNDS // len(ids))
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                theirs, their_labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()

                def window(anchor):
                    wanted = lists[anchor]
                    counts = (their_labels == labels[anchor]) == same_label
                    return min(b.least for b in wanted), max(b.greatest for b in wanted), counts & (theirs != ids[anchor])

                for anchor, found, scores in tree.scores_in(matrix(part.column("vector")).astype(float), window):
                    if len(found):
                        for best in lists[anchor]:
                            best.add(scores, theirs[found])
        rows = [(ids[a], place, b) for a, some in enumerate(lists) for place, b in enumerate(some)]
        sizes = [len(b.ids) for _, _, b in rows]
        anchors, places = (np.repeat(np.array([r[i] for r in rows], np.int64), sizes) for i in (0, 1))
        found, scores = np.concatenate([b.ids for *_, b in rows]), np.concatenate([b.scores for *_, b in rows]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchors, places, found, scores)], ["anchor_id", "place", "vec_id", "score"])

    return work


def mine_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = SCALE
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row that ``anchors`` selects.

    ``vectors`` has vec_id, embedding and label. Components x count as
    ``floor(scale * x)``; scores are whole inner products, exact up to 2^53. An
    anchor's positives are its ``positives`` best-scoring other rows of the same
    label. For each, the ``negatives`` best-scoring rows of other labels are
    returned whose score lies between ``window`` percent of the positive's.
    A positive with a negative score has no such rows. Ties go to the smaller
    vec_id, and fewer rows are returned where there are no more. Rows with a null
    id or label, or with a vector that is null, empty or holds a null or non-finite number,
    take no part. A row with the anchor's id is the anchor itself; of repeated anchors one asks.
    All vectors must have one length. Other columns are ignored.
    """
    rows = whole_number_vectors(vectors.where("label is not null"), scale)
    rows = scratch_table(rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector"), "labelled_vectors")
    asked = rows.where(anchors).groupBy("vec_id").agg(F.min_by(F.struct("label", "vector"), F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    schema = "anchor_id long, place long, vec_id long, score long"
    best = lambda found, keys, k: found.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    ).where(F.col("rank") <= k)

    friends = against_all(asked, rows, _search(lambda asked: [[_Best(positives)] for _ in range(len(asked))], True), schema, ANCHOR_ROWS)
    friends = scratch_table(best(friends, ["anchor_id"], positives).select("anchor_id", "rank", "vec_id", "score"), "anchor_positives")
    limits = friends.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("positives"))

    def windows(asked):
        scores = ([p["score"] for p in some] for some in asked["positives"].to_pylist())
        return [[_Best(negatives, -(-window[0] * s // 100), window[1] * s // 100) for s in some] for some in scores]

    found = against_all(asked.join(limits, "vec_id"), rows, _search(windows, False), schema, ANCHOR_ROWS)
    found = best(found, ["anchor_id", "place"], negatives)
    named = friends.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
