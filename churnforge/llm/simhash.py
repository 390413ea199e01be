"""Near-duplicates by SimHash, linked by meet-in-the-middle ball hashing.

Two fingerprints at most three bits apart always have a third value between
them, at most one bit from one and two bits from the other. So every fingerprint
emits the values around it, the values are shuffled, and fingerprints that share
one are linked, without comparing pairs.

Three cuts keep that ball small, and none loses a link:

* Equal fingerprints count once.
* Only fingerprints that agree with another one on three of six bit blocks emit
  anything; three differing bits leave at least three blocks untouched.
* The two-bit values are needed only at a distance of exactly three, where the
  two fingerprints differ in parity, so only those with an even number of set
  bits emit them. And of three differing bits two lie in the same half of the
  word, so only pairs of bits within a half are flipped.

Around one value at most 1,057 fingerprints can lie, so no group is unbounded.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.graphs import components
from churnforge.llm.row_sets import flag_rows
from churnforge.scratch import scratch_table
from churnforge.session import table_path

SEED = 42
BITS = 64
BLOCKS = ((0, 11), (11, 22), (22, 33), (33, 44), (44, 54), (54, 64))
BLOCK_TRIPLES = [sum(((1 << hi) - (1 << lo)) for lo, hi in some) for some in combinations(BLOCKS, 3)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of one text: a bit is set if over half the shingle hashes have it; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), SEED) for s in shingles), np.dtype("<u8"))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        octets = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, *more: str) -> DataFrame:
    """(doc_id, fingerprint) of every row, and the long columns ``more``; a null text counts as empty."""

    def run(batches):
        for batch in batches:
            prints = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64()), *batch.columns[2:]], ["doc_id", "fingerprint", *more])

    schema = ", ".join(f"{name} long" for name in ("doc_id", "fingerprint", *more))
    return docs.select(F.col("doc_id").cast("long"), "text", *more).mapInArrow(run, schema)


def _with_possible_partner(prints: DataFrame) -> DataFrame:
    """Distinct fingerprints that equal another one on some three of the six blocks."""
    parts = F.array(*(F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
                      for i, mask in enumerate(BLOCK_TRIPLES)))
    keys = prints.select("fingerprint", F.inline(parts))
    shared = keys.groupBy("blocks", "bits").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).where("x <> y")
    return keys.join(shared.select("blocks", "bits"), ["blocks", "bits"], "left_semi").select("fingerprint").distinct()


def _ball(max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit masks flipped by every fingerprint, and those flipped by even ones only."""
    single = [1 << i for i in range(BITS)]
    pairs = [a | b for half in (single[:32], single[32:]) for a, b in combinations(half, 2)]
    near, far = {0: ([0], []), 1: ([0], single), 2: ([0, *single], []), 3: ([0, *single], pairs)}[max_bits]
    return np.array(near, np.uint64), np.array(far, np.uint64)


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that join all distinct fingerprints at most ``max_bits`` apart, directly or through others.

    Every edge is a true link. Around each shared value the fingerprints nearest
    to it are within reach of all others there, so a star from the least of them
    keeps the group connected.
    """
    near, far = _ball(max_bits)

    def emit(batches):
        for batch in batches:
            whole = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(whole), 512):
                some = whole[at : at + 512]
                even = some[np.bitwise_count(some) % 2 == 0]
                value = np.concatenate([(some[:, None] ^ near).ravel(), (even[:, None] ^ far).ravel()])
                origin = np.concatenate([np.repeat(some, len(near)), np.repeat(even, len(far))])
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(origin.view(np.int64))], ["value", "fingerprint"])

    reach = len(near) > 1  # bits from a value at which fingerprints still count as near it

    def star(batches):
        last_value, last_centre = None, 0
        for batch in batches:
            value, origin = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(value):
                continue
            first = np.r_[value[0] != last_value, value[1:] != value[:-1]]
            centre = np.where(first, origin, 0)
            at = np.maximum.accumulate(np.where(first, np.arange(len(value)), -1))
            centre = np.where(at >= 0, centre[at], last_centre)
            last_value, last_centre = value[-1], centre[-1]
            close = np.bitwise_count((centre ^ value).view(np.uint64)) <= reach
            linked = close & (centre != origin)
            yield pa.RecordBatch.from_arrays([pa.array(centre[linked]), pa.array(origin[linked])], ["a", "b"])

    values = prints.select("fingerprint").mapInArrow(emit, "value long, fingerprint long")
    ordered = values.repartition("value").sortWithinPartitions("value", F.expr("bit_count(value ^ fingerprint)"), "fingerprint")
    return ordered.mapInArrow(star, "a long, b long").distinct()


def _groups(docs: DataFrame, shingle_words: int, max_bits: int, first: F.Column, *more: str) -> tuple[DataFrame, DataFrame]:
    """``fingerprints`` as written, and the distinct ones, each with ``first`` over its rows and its group's ``root``."""
    if max_bits not in range(4):
        raise ValueError("max_bits must be 0, 1, 2 or 3")
    prints = scratch_table(fingerprints(docs, shingle_words, *more), "simhash_prints")
    distinct = prints.groupBy("fingerprint").agg(first)
    near = components(links(_with_possible_partner(distinct), max_bits))
    rooted = distinct.join(near.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return prints, rooted.withColumn("root", F.coalesce("root", "fingerprint"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each group that ``near_duplicates`` finds.

    It is the row with the smallest doc_id. Rows without an id come last, and
    those that share an id are taken in the order in which they are read.
    """
    numbered = scratch_table(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered_documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    _, rooted = _groups(numbered.select("doc.doc_id", "doc.text", "row"), shingle_words, max_bits, F.min(place).alias("first"), "row")
    kept = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    return flag_rows(numbered, kept).where("chosen").select("doc.*")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over fingerprints at most
    ``max_bits`` (0 to 3) apart. Null and empty texts have fingerprint 0 and are
    linked like any other; a null doc_id is kept but never becomes a component's
    id unless all its members lack one. Repeated rows are returned each. Other
    columns are ignored.
    """
    prints, rooted = _groups(docs, shingle_words, max_bits, F.min("doc_id").alias("first_doc"))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most three bits apart."""
    found = near_duplicates(spark.read.parquet(table_path(source_dir, "documents")))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
