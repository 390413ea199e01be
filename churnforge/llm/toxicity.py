"""Toxicity classifier that doesn't react to who is mentioned.

A logistic regression over the distinct words of a text. For every training text
that names a group of people, a counterpart names another group instead. The two
should score alike, so training adds the squared change of score between them to
its loss. A word that only names a group can then not carry toxicity by itself.

The fit uses a bounded sample of labelled rows and keeps few words (an L1
penalty), so long clean texts don't add up to a high score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.words import hashed_words
from churnforge.scratch import scratch_table
from churnforge.session import table_path

THRESHOLD = 0.3
TRAINING_ROWS = 20_000  # labelled rows a fit uses at most, drawn by a hash of the id
LEAST_TEXTS = 5  # a word in fewer training texts isn't learned from
AGREEMENT = 1.0  # weight of the change of score between counterparts
SPARSITY = 3e-4
REFIT = 0.1  # share of the penalty that holds once the words are picked
STEPS = 200

#: Words that name groups of people; each is swapped for the next of its line.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic", "sikh"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics", "sikhs"),
    ("gay", "straight", "lesbian", "bisexual", "heterosexual", "homosexual", "queer"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("girls", "boys"), ("female", "male"), ("she", "he"), ("her", "his"),
    ("transgender", "cisgender"), ("deaf", "hearing"), ("blind", "sighted"), ("disabled", "abled"), ("old", "young"),
    ("immigrant", "native"), ("immigrants", "natives"), ("refugee", "resident"), ("refugees", "residents"),
    ("frau", "mann"), ("frauen", "männer"), ("mujer", "hombre"), ("mujeres", "hombres"), ("femme", "homme"), ("femmes", "hommes"),
    ("musulmán", "cristiano", "judío"), ("musulman", "chrétien", "juif"), ("muslime", "christen", "juden"),
)


_SWAPS = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def word_set(text: str) -> np.ndarray:
    """Ascending hashes of the distinct words (runs of letters, lower case) of a text."""
    return np.unique(hashed_words(text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS))[0]).view(np.int64)


def counterpart(text: str) -> str | None:
    """The text with every named group replaced by another; None if it names none."""
    words = text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).decode("utf-8", "surrogatepass").split()
    return None if _SWAPS.keys().isdisjoint(words) else " ".join(_SWAPS.get(w, w) for w in words)


@dataclass
class Classifier:
    """Weights of the words that matter; all others weigh nothing."""

    words: np.ndarray
    weights: np.ndarray
    constant: float

    def score(self, text: str) -> float:
        """Chance from 0 to 1 that the text is toxic."""
        found = np.isin(self.words, word_set(text), assume_unique=True)
        return float(1 / (1 + np.exp(-(self.constant + self.weights[found].sum()))))


class _Sets:
    """Word sets as a sparse 0/1 matrix: one row a text, one column a learned word."""

    def __init__(self, sets: list[np.ndarray], vocabulary: np.ndarray):
        found = [at[vocabulary.take(at, mode="clip") == s] for s in sets for at in [np.searchsorted(vocabulary, s)]] if len(vocabulary) else []
        self.rows = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found])
        self.columns = np.concatenate([np.empty(0, np.int32), *(f.astype(np.int32) for f in found)])
        self.shape = (len(sets), len(vocabulary))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def back(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, rows[self.rows], self.shape[1])


def _weights(
    sets: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], vocabulary: np.ndarray, agreement: float, sparsity: float
) -> tuple[np.ndarray, float]:
    """(weight of each word, constant) by accelerated proximal gradient steps."""
    data, count = _Sets(sets, vocabulary), len(labels)
    ones, others = (_Sets([p[i] for p in pairs], vocabulary) for i in (0, 1))
    rate = (labels.sum() + 0.5) / (count + 1)
    # Rare words move slowly at a common step size, so each column is scaled by how often it occurs.
    scale = 1 / np.sqrt(np.maximum(data.back(np.ones(count)) / count, 1e-9))
    probe = np.ones(len(vocabulary))
    bound = 1.0
    for _ in range(20):  # power iteration for the largest curvature
        probe /= max(np.linalg.norm(probe), 1e-12)
        gap = ones.times(scale * probe) - others.times(scale * probe)
        curved = scale * (data.back(data.times(scale * probe)) / 4 + 2 * agreement * (ones.back(gap) - others.back(gap))) / count
        bound, probe = max(np.linalg.norm(curved), 1e-9), curved
    step = 1 / (1.1 * bound + 0.25)
    weights = ahead = np.zeros(len(vocabulary))
    constant = constant_ahead = float(np.log(rate / (1 - rate)))
    speed = 1.0
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-(data.times(scale * ahead) + constant_ahead))) - labels
        gap = ones.times(scale * ahead) - others.times(scale * ahead)
        slope = scale * (data.back(error) + 2 * agreement * (ones.back(gap) - others.back(gap))) / count
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity * scale, 0)
        new_constant = constant_ahead - step * error.mean()
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        push = (speed - 1) / faster
        ahead, constant_ahead = new + push * (new - weights), new_constant + push * (new_constant - constant)
        weights, constant, speed = new, new_constant, faster
    return scale * weights, float(constant)


def train(sets: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], agreement: float = AGREEMENT) -> Classifier:
    """Fit word weights. ``pairs`` holds the word sets of texts and their counterparts.

    The first fit picks the words. Its penalty also shrinks their weights, which
    would leave a text with a single toxic word below the threshold, so the second
    fits the picked words again under a smaller one.
    """
    if not len(labels):
        return Classifier(np.empty(0, np.int32), np.empty(0), -np.inf)
    words, texts = np.unique(np.concatenate(sets), return_counts=True)
    vocabulary = words[texts >= LEAST_TEXTS]
    for sparsity in (SPARSITY, SPARSITY * REFIT):
        weights, constant = _weights(sets, labels, pairs, vocabulary, agreement, sparsity)
        vocabulary, weights = vocabulary[weights != 0], weights[weights != 0]
    return Classifier(vocabulary, weights, constant)


def fit(texts: DataFrame, agreement: float = AGREEMENT) -> Classifier:
    """Train on ``texts`` (text, toxic), whose size the caller bounds; labels other than 0 and 1 are ignored.

    Without any labelled text, the classifier scores every text 0. The tasks drop the
    words that are too rare to learn from and number the others, which is what
    reaches the driver.
    """

    def split(batches):
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(0)]
            others = [counterpart(t) for t in texts]
            lists = [[word_set(t) for t in texts], [None if o is None else word_set(o) for o in others]]
            yield pa.RecordBatch.from_arrays([batch.column(1), *(pa.array(some, pa.list_(pa.int64())) for some in lists)], ["toxic", "words", "swapped"])

    labelled = texts.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int"))
    held = scratch_table(labelled.mapInArrow(split, "toxic int, words array<long>, swapped array<long>"), "word_sets")
    common = held.select(F.explode("words").alias("word")).groupBy("word").count().where(F.col("count") >= LEAST_TEXTS)
    known = np.sort(common.select("word").toArrow()["word"].to_numpy())
    shared = held.sparkSession.sparkContext.broadcast(known)

    def number(words) -> bytes | None:
        if words is None:
            return None
        known, words = shared.value, np.array(words, np.int64)
        place = np.searchsorted(known, words)
        return place[known.take(place, mode="clip") == words].astype(np.int32).tobytes() if len(known) else b""

    def numbered(batches):
        for batch in batches:
            columns = [pa.array([number(words) for words in batch.column(i).to_pylist()], pa.binary()) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["toxic", "words", "swapped"])

    found = held.mapInArrow(numbered, "toxic int, words binary, swapped binary").toPandas()
    sets = [np.frombuffer(w, np.int32) for w in found["words"]]
    pairs = [(mine, np.frombuffer(swapped, np.int32)) for mine, swapped in zip(sets, found["swapped"]) if swapped is not None]
    model = train(sets, found["toxic"].to_numpy(float), pairs, agreement)
    return Classifier(known[model.words], model.weights, model.constant)


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1. A null text counts as empty; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    return docs.withColumn("toxicity", toxicity(F.coalesce("text", F.lit(""))))


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts with their label, for at most ``rows`` labelled documents drawn by a hash of their id."""
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the quarter of ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from the labels of three quarters of them."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(source_dir, "labels")).where(~held_out())
    scored = score(docs, fit(training_sample(docs, labels)))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
