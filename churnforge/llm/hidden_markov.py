"""Hidden Markov language model over word classes.

The most frequent words have a class each; all others share the class of their
last three letters. Hidden states emit classes, and a class emits its words by
their smoothed counts, so the model gives every text an exact probability while
its size stays fixed. Baum-Welch trains the states: every partition of the
training texts adds up its expected counts, and Spark sums them. The forward
recursion runs over many texts at once, scaled at every token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.words import hashed_words, mix
from churnforge.scratch import scratch_table
from churnforge.session import table_path

OWN_CLASSES = 4096  # words with a class of their own
ENDINGS = 1024  # classes of all other words, by their ending
CLASSES = OWN_CLASSES + ENDINGS
COMMON_WORDS = 65_536  # words whose counts every task holds
STATES = 8
ROUNDS = 6
SEGMENT = 256  # training walks texts in runs of so many moves
SLAB_TOKENS = 1 << 18
END = np.uint64(0x1D0C_5EED)  # stands for the end of a text
SMOOTHING = 0.1


def tokens_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word and of the end, ending class of each)."""
    words, endings = hashed_words((text or "").encode("utf-8", "surrogatepass").lower())
    classes = mix(endings.astype(np.uint64)) % np.uint64(ENDINGS)
    return np.append(words, END).view(np.int64), np.append(classes, 0).astype(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all rows of a single text column."""

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 1024):
                pairs = [tokens_of(t.as_py()) for t in batch.column(0).slice(at, 1024)]
                words, first, n = np.unique(np.concatenate([w for w, _ in pairs]), return_index=True, return_counts=True)
                endings = np.concatenate([e for _, e in pairs])[first]
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(endings), pa.array(n)], ["word", "ending", "n"])

    partial = texts.mapInArrow(run, "word long, ending long, n long")
    return partial.groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What every task needs of the counts; its size doesn't depend on the corpus."""

    common: np.ndarray  # hashes of common words, ascending
    counts: np.ndarray  # their counts
    classes: np.ndarray  # their classes, -1: by ending
    class_totals: np.ndarray  # smoothed token total of each class
    total: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        # Written first: collecting an ordered limit would send that many rows of every partition here.
        top = scratch_table(counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS), "common_words").orderBy(F.desc("n"), "word").toPandas()
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
        own = top[:OWN_CLASSES]
        tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
        tokens[OWN_CLASSES + by_ending["ending"].to_numpy(int)] = by_ending["n"]
        words[OWN_CLASSES + by_ending["ending"].to_numpy(int)] = by_ending["words"]
        np.subtract.at(tokens, OWN_CLASSES + own["ending"].to_numpy(int), own["n"].to_numpy(float))
        np.subtract.at(words, OWN_CLASSES + own["ending"].to_numpy(int), 1)
        tokens[: len(own)], words[: len(own)] = own["n"], 1
        order = np.argsort(top["word"].to_numpy(np.int64))
        classes = np.where(np.arange(len(top)) < OWN_CLASSES, np.arange(len(top)), -1)[order]
        return cls(top["word"].to_numpy(np.int64)[order], top["n"].to_numpy(np.int64)[order], classes, tokens + SMOOTHING * (words + 1), total, distinct)

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(class, count) of each token; the count of a word that isn't common is -1."""
        if not len(self.common):
            return OWN_CLASSES + endings, np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.common, words), len(self.common) - 1)
        hit = self.common[at] == words
        own = np.where(hit, self.classes[at], -1)
        return np.where(own >= 0, own, OWN_CLASSES + endings), np.where(hit, self.counts[at], -1)


def coded_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each row's class sequence, what its common words contribute to the scores, and its other words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        known = shared.value
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = []
                for text in batch.column(1).slice(at, 512):
                    words, endings = tokens_of(text.as_py())
                    classes, counts = known.look_up(words, endings)
                    common = counts >= 0
                    rows.append((len(words), int(common.sum()), float(np.log10(counts[common] + SMOOTHING).sum()),
                                 float(np.log10(known.class_totals[classes]).sum()), classes.astype("<u2").tobytes(), words[~common]))
                n, hits, logs, totals, codes, rare = zip(*rows)
                rare_words = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(r) for r in rare])], pa.int32()), pa.array(np.concatenate(rare)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, 512), batch.column(2).slice(at, 512), pa.array(n, pa.int64()), pa.array(hits, pa.int64()),
                     pa.array(logs), pa.array(totals), pa.array(codes, pa.binary()), rare_words],
                    ["doc_id", "held_out", "n_tokens", "common_known", "common_log", "class_log", "classes", "rare"])

    schema = "doc_id long, held_out boolean, n_tokens long, common_known long, common_log double, class_log double, classes binary, rare array<long>"
    return docs.select("doc_id", "text", "held_out").mapInArrow(run, schema)


@dataclass
class Model:
    """Start, transition (from, to) and emission (class, state) probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def from_counts(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
        start, moves, emits = start + 1e-3, moves + 1e-3, emits + 1e-3
        return cls(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))

    @classmethod
    def initial(cls, class_totals: np.ndarray, states: int = STATES) -> Model:
        noise = np.random.default_rng(13).normal(0, 0.5, (len(class_totals), states))
        return cls.from_counts(np.ones(states), np.eye(states) * 9 + 1 / states, class_totals[:, None] * np.exp(noise))


def _side_by_side(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences by falling length: (their order, codes step by step, where each step begins and the last ends)."""
    sizes = np.array([len(s) for s in sequences])
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    running = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    begins = np.r_[0, np.cumsum(running)]
    codes = np.empty(begins[-1], np.int64)
    for row, at in enumerate(order):
        codes[begins[: sizes[row]] + row] = sequences[at]
    return order, codes, begins


def log10_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each class sequence, by the forward recursion scaled at every token."""
    order, codes, begins = _side_by_side(sequences)
    totals = np.zeros(len(sequences))
    state, ones = None, np.ones(len(model.start))
    for begin, end in zip(begins[:-1], begins[1:]):
        live = end - begin
        state = (model.start if state is None else state[:live] @ model.moves) * model.emits[codes[begin:end]]
        scale = state @ ones
        totals[:live] += np.log10(scale)
        state /= scale[:, None]
    result = np.empty(len(sequences))
    result[order] = totals
    return result


def training_runs(codes: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
    """(run, whether it goes on from an earlier one). Neighbours share a token, so each move is in exactly one run."""
    for at in range(0, max(len(codes) - 1, 1), SEGMENT):
        yield codes[at : at + SEGMENT + 1], at > 0


def expected_counts(model: Model, runs: list[tuple[np.ndarray, bool]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of :func:`training_runs` under the model (one Baum-Welch pass).

    A run that goes on begins in any state, by how common the states are; its first
    token is no start and was counted at the end of the run before.
    """
    order, codes, begins = _side_by_side([codes for codes, _ in runs])
    goes_on = np.array([later for _, later in runs])[order]
    common = np.linalg.matrix_power(model.moves, 64)[0]
    opening = np.where(goes_on[:, None], common, model.start)
    ones, steps = np.ones(len(model.start)), list(zip(begins[:-1].tolist(), begins[1:].tolist()))
    emitted = model.emits[codes]
    forward, state = np.empty_like(emitted), None
    for begin, end in steps:
        state = (opening if state is None else state[: end - begin] @ model.moves) * emitted[begin:end]
        scale = (state @ ones)[:, None]
        state /= scale
        emitted[begin:end] /= scale
        forward[begin:end] = state
    moves, back = np.zeros_like(model.moves), model.moves.T.copy()
    after = None  # chance of what follows each step, for the sequences that go on
    for begin, end in reversed(steps):
        here = forward[begin:end]
        ahead = emitted[begin:end]
        if after is not None:
            moves += here[: len(after)].T @ after
            follow = after @ back
            here[: len(after)] *= follow
            ahead[: len(after)] *= follow
        after = ahead
    forward[: begins[1]][goes_on] = 0
    emits = np.stack([np.bincount(codes, forward[:, k], len(model.emits)) for k in range(len(model.start))], axis=1)
    return forward[: begins[1]].sum(axis=0), moves * model.moves, emits


def trained_model(coded: DataFrame, class_totals: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all rows of ``coded``; each round sums expected counts over the partitions."""
    model, context = Model.initial(class_totals, states), coded.sparkSession.sparkContext
    size = states + states * states
    for _ in range(rounds):
        shared = context.broadcast(model)

        def run(batches, shared=shared):
            current, sums = shared.value, np.zeros(size + CLASSES * states)
            waiting, tokens = [], 0

            def add():
                for at, part in zip((0, states, size), expected_counts(current, waiting)):
                    sums[at : at + part.size] += part.ravel()

            for batch in batches:
                for row in batch.column(0):
                    for part in training_runs(np.frombuffer(row.as_py(), "<u2")):
                        waiting.append(part)
                        tokens += len(part[0])
                        if tokens >= SLAB_TOKENS:
                            add()
                            waiting, tokens = [], 0
            if waiting:
                add()
            some = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], ["cell", "expected"])

        cells = coded.select("classes").mapInArrow(run, "cell long, expected double").groupBy("cell").agg(F.sum("expected").alias("expected")).toPandas()
        sums = np.zeros(size + CLASSES * states)
        sums[cells["cell"].to_numpy(int)] = cells["expected"]
        model = Model.from_counts(sums[:states], sums[states:size].reshape(states, states), sums[size:].reshape(CLASSES, states))
        shared.unpersist()
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, held_out); rows with ``held_out`` true aren't learned from.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (log10
    of smoothed word frequencies) and score (log10 probability by the model). A
    null text counts as empty: one token, the end. Repeated rows are scored each.
    Without training rows every word is unknown.
    """
    counts = scratch_table(word_counts(docs.where("not held_out").select("text")), "word_counts")
    vocabulary = Vocabulary.of(counts)
    coded = scratch_table(coded_texts(docs, vocabulary).withColumn("row", F.monotonically_increasing_id()), "coded_texts")
    model = docs.sparkSession.sparkContext.broadcast(trained_model(coded.where("not held_out"), vocabulary.class_totals))

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                likelihoods = log10_likelihoods(model.value, [np.frombuffer(c.as_py(), "<u2") for c in part.column(1)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(likelihoods)], ["row", "class_score"])

    # Words that aren't common meet their counts in a shuffle and come back as one sum for each row.
    rare = coded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log"))
    likelihood = coded.select("row", "classes").mapInArrow(run, "row long, class_score double")
    rows = coded.select("row", "doc_id", "held_out", "n_tokens", "common_known", "common_log", "class_log")
    joined = rows.join(likelihood, "row").join(rare, "row", "left")
    words_log = F.col("common_log") + F.coalesce("rare_log", F.lit(0.0))
    all_words = float(np.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1)))
    return joined.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (words_log - F.col("n_tokens") * all_words).alias("base_score"),
        (words_log - F.col("class_log") + F.col("class_score")).alias("score"),
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document by a model that learns from nine tenths of them, chosen by a checksum of the id."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select(F.col("doc_id").cast("long"), "text")
    return score_texts(docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))))
