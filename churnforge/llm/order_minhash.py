"""Order MinHash: document fingerprints that follow edit distance.

A word shingle that occurs again in its text counts as a new item, numbered by
occurrence. Each sketch picks the items with the least hashes of its own hash
function, puts them back into text order and hashes the tuple. Two texts agree on
a sketch if they share those shingles in the same order, so moving text lowers
the likeness as well as changing it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.words import hashed_words, mix
from churnforge.session import table_path

SHINGLE_WORDS = 3
SKETCHES = 64
PICKS = 2
COLUMNS = 4096
_draw = np.random.default_rng(11)
_FACTORS = _draw.integers(0, 1 << 63, (SKETCHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _draw.integers(0, 1 << 63, (SKETCHES, 1), np.uint64)
_PLACES = _draw.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
LAST = np.uint64(2**64 - 1)


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE_WORDS`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    joined = sum(words[i : len(words) - width + 1 + i] * _PLACES[i] for i in range(width))
    return mix(joined + np.uint64(width))


def _numbered(shingles: np.ndarray) -> np.ndarray:
    """The shingles with their occurrence number mixed in, so repeats differ."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    place = np.arange(len(ranked))
    count = np.empty(len(ranked), np.uint64)
    count[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return mix(shingles + count * _PLACES[40])


def fingerprint(text: str) -> np.ndarray:
    """``SKETCHES`` 16-bit sketches; all zero for a text without words."""
    shingles = _shingles(hashed_words(text.encode("utf-8", "surrogatepass"))[0])
    if not len(shingles):
        return np.zeros(SKETCHES, "<u2")
    items, rows = _numbered(shingles), np.arange(SKETCHES)
    least, places = [], []
    for at in range(0, len(items), COLUMNS):
        hashes = (items[at : at + COLUMNS] ^ _SHIFTS) * _FACTORS
        for _ in range(min(PICKS, hashes.shape[1])):
            column = hashes.argmin(axis=1)
            least.append(hashes[rows, column])
            places.append(at + column)
            hashes[rows, column] = LAST
    least, places = np.stack(least, 1), np.stack(places, 1)
    chosen = np.sort(np.take_along_axis(places, np.argsort(least, axis=1, kind="stable")[:, :PICKS], axis=1), axis=1)
    tuples = sum(shingles[chosen[:, i]] * _PLACES[50 + i] for i in range(chosen.shape[1]))
    return (mix(tuples) >> np.uint64(48)).astype("<u2")


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal sketches, 0 to 1."""
    return float(np.mean(one == other))


def _with_successors(docs: DataFrame) -> DataFrame:
    """Rows in id order inside buckets of neighbouring ids; each bucket also ends with the row after it.

    Only the bucket limits and each bucket's least id (a few per partition) are
    gathered; the texts move once.
    """
    spark = docs.sparkSession
    placed = docs.withColumn("place", F.coalesce("doc_id", F.lit(-(2**63))))
    wanted = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    limits = placed.approxQuantile("place", [i / wanted for i in range(1, wanted)], 0.1 / wanted)
    splits = [-float("inf"), *sorted(set(limits)), float("inf")]
    if len(splits) > 2:
        placed = Bucketizer(splits=splits, inputCol="place", outputCol="bucket").transform(placed)
    else:
        placed = placed.withColumn("bucket", F.lit(0.0))
    heads = sorted(tuple(r) for r in placed.groupBy("bucket").agg(F.min("place")).collect())
    before = [(heads[i][1], heads[i - 1][0]) for i in range(len(heads))]  # the first bucket follows the last
    copies = spark.createDataFrame(before, "place long, earlier double")
    homes = F.array(F.struct(F.col("bucket"), F.lit(False).alias("after")), F.struct(F.col("earlier").alias("bucket"), F.lit(True).alias("after")))
    dealt = placed.join(F.broadcast(copies), "place", "left").select("doc_id", "text", "place", F.inline(F.filter(homes, lambda h: h["bucket"].isNotNull())))
    return dealt.repartition("bucket").sortWithinPartitions("bucket", "after", "place", "text").select("doc_id", "text", "bucket", "after")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the text edited with its successor's beginning, and compare them.

    The successor is the next row by doc_id (ties by text, null ids first); the
    last row's is the first. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (hexadecimal), near_edited and near_next. A null text
    counts as empty; repeated rows are returned each; other columns are ignored.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        held = None  # the row whose successor hasn't come yet
        for batch in batches:
            rows = []
            for doc_id, text, bucket, after in zip(*(column for column in batch.columns)):
                text, bucket = text.as_py(), bucket.as_py()
                if after.as_py() and held is None:
                    continue
                own = fingerprint(text)
                if held is not None:
                    last_id, last_text, last_own = held
                    cut = len(last_text) // 4
                    edited = last_text[: len(last_text) - cut] + text[:cut]
                    changed = last_own if edited == last_text else fingerprint(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    rows.append((last_id, len(last_text), digest, last_own.tobytes().hex(), changed.tobytes().hex(), likeness(last_own, changed), likeness(last_own, own)))
                held = None if after.as_py() else (doc_id.as_py(), text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2)], names)

    whole = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return _with_successors(whole).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return fingerprint_documents(spark.read.parquet(table_path(source_dir, "documents")))
