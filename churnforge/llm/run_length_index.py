"""Removing repeated passages with a run-length compressed suffix index.

A byte goes if some ``length``-byte string covers it that also starts earlier in
the corpus. The work is dealt by content:

1. Every string of that length is represented by its least 32-byte seed. Strings
   with the same seed that start one after another form a stretch, so equal
   strings always meet under one seed.
2. Stretches meet under their seed. Exact later copies of a stretch are repeats
   as a whole; a seed with a single stretch holds none. What is left, stretches that
   share a seed but differ somewhere, goes to an index.
3. The index sorts all suffixes of its stretches, keeps their Burrows-Wheeler
   transform as runs, and samples text positions only where runs meet. From those
   samples follow, for every position of the text in order, its neighbour in suffix
   order and how long the two agree (the matching statistics). Where they agree for
   the full length, the neighbours are chained, and all but the first of a chain
   are repeats.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnforge.llm.row_sets import flag_rows
from churnforge.llm.words import Substrings
from churnforge.scratch import scratch_table
from churnforge.session import table_path

LENGTH = 100
SEED = 32
PLACE_BITS = 20  # a seed's place in its block, below its hash; a stretch has fewer strings than a block
INDEX_BYTES = 1 << 18  # stretches of several seeds share an index up to this size


def _least_seeds(hashes: np.ndarray, span: int) -> np.ndarray:
    """Least (hash, place) among each ``span`` neighbouring seeds; the first one on ties."""
    least = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = span - width
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def stretches(text: bytes, length: int = LENGTH):
    """(seed, content hash, place) of each stretch of the text, as arrays.

    A place holds the start, the number of strings and whether the stretch can
    repeat itself, as ``_place_parts`` returns them. Places order like starts.
    """
    step = (1 << PLACE_BITS) - length
    found = []
    for at in range(0, max(len(text) - length + 1, 0), step):
        block = Substrings(np.frombuffer(text, np.uint8, min(step + length - 1, len(text) - at), at))
        least = _least_seeds(block.windows(SEED), length - SEED + 1)
        seeds = least >> np.uint64(PLACE_BITS)
        starts = np.flatnonzero(np.r_[True, seeds[1:] != seeds[:-1]])
        ends = np.r_[starts[1:], len(seeds)]
        # A seed that stands at two places of one stretch may hide equal strings inside it.
        own = least[starts] != least[ends - 1]
        found.append((seeds[starts].view(np.int64), block.hashes(starts, ends + length - 1).view(np.int64), (at + starts) << PLACE_BITS + 1 | (ends - starts) << 1 | own))
    return [np.concatenate(column) for column in zip(*found)] if found else [np.empty(0, np.int64)] * 3


def _place_parts(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, strings, repeats itself) of places."""
    return place >> PLACE_BITS + 1, (place >> 1) & (1 << PLACE_BITS) - 1, place & 1 == 1


def suffix_order(text: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Suffixes in order. Each stops at its stretch's end (``ends``), and equal ones stand in text order."""
    size, many = len(text), int(owner[-1]) + 1
    left = np.minimum(ends - np.arange(size), 7).astype(np.uint8)
    padded = np.concatenate((text, np.zeros(7, np.uint8)))
    key = np.zeros(size, np.uint64)
    for i in range(7):
        key = key << np.uint64(8) | np.where(left > i, padded[i : size + i], 0)
    key = key << np.uint64(8) | left
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    fresh = np.r_[True, ranked[1:] != ranked[:-1]]
    del left, padded, key, ranked  # a large group needs the room below
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    known = 7
    while True:
        tied = np.flatnonzero(~(fresh & np.r_[fresh[1:], True]))
        if not len(tied):
            return order
        some = order[tied]
        beyond = some + known
        # A suffix that has ended comes before all that go on, in text order.
        follow = np.where(beyond < ends[some], rank[np.minimum(beyond, size - 1)] + many, owner[some])
        both = rank[some] * (size + many) + follow
        by = np.argsort(both, kind="stable")
        del beyond, follow
        some, both = some[by], both[by]
        order[tied] = some
        new = np.r_[True, both[1:] != both[:-1]]
        fresh[tied] = new
        rank[some] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        known *= 2


class RunLengthIndex:
    """Samples of the run-length compressed transform: where runs begin, and the run end before each."""

    def __init__(self, parts: list[bytes]):
        sizes = np.array([len(p) for p in parts])
        self.text = np.frombuffer(b"".join(parts), np.uint8)
        self.owner = np.repeat(np.arange(len(parts), dtype=np.int32), sizes)
        self.ends = np.repeat(np.cumsum(sizes).astype(np.int32 if sizes.sum() < 1 << 31 else np.int64), sizes)
        order = suffix_order(self.text, self.ends, self.owner)
        first = np.zeros(len(self.text), bool)
        first[np.cumsum(sizes) - sizes] = True
        before = np.where(first, -1, np.r_[0, self.text[:-1].astype(np.int64)])[order]
        heads = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (before[1:] < 0)])
        self.runs = len(heads)
        place = np.argsort(order[heads])
        self.samples = order[heads][place]
        self.neighbours = np.where(heads > 0, order[heads - 1], -1)[place]

    def matches(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(position, its neighbour in suffix order) wherever both agree for ``length`` bytes or more.

        Between two samples the neighbour moves along with the text and the
        agreement shrinks by one a byte, so a sample's match tells all of them.
        """
        block, one, other = Substrings(self.text), self.samples, self.neighbours
        until = np.r_[one[1:], len(self.text)]
        long = (other >= 0) & (one + length <= self.ends[one]) & (other + length <= self.ends[other])
        long[long] = block.hashes(one[long], one[long] + length) == block.hashes(other[long], other[long] + length)
        one, other, until = one[long], other[long], until[long]
        low = np.full(len(one), length)
        high = np.minimum(np.minimum(self.ends[one] - one, self.ends[other] - other), until - one + length - 1)
        high = np.maximum(high, low)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = block.hashes(one, one + middle) == block.hashes(other, other + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        count = np.minimum(low - length + 1, until - one)
        along = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(one, count) + along, np.repeat(other, count) + along

    def repeats(self, length: int) -> np.ndarray:
        """Ascending positions whose ``length``-byte string also starts earlier in the indexed text."""
        here, there = self.matches(length)
        if not len(here):
            return here
        chain = np.arange(len(self.text))
        chain[here] = there
        places = np.union1d(here, there)
        while True:
            further = chain[chain[places]]
            if np.array_equal(further, chain[places]):
                break
            chain[places] = further
        first = np.unique(chain[places], return_index=True)[1]
        later = np.ones(len(places), bool)
        later[first] = False
        return places[later]


def _sorted_out(batches):
    """Stretches in order of (seed, content, text order): later copies, and firsts of seeds with several contents."""
    held = None  # the last first-of-its-content, until its successor is known
    for batch in batches:
        if not len(batch):
            continue
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        follows = False
        if held is not None:
            rows, follows = [np.r_[h, c] for h, c in zip(held[0], rows)], held[1]
        seed, content = rows[0], rows[1]
        first = np.r_[True, (seed[1:] != seed[:-1]) | (content[1:] != content[:-1])]
        firsts = np.flatnonzero(first)
        same = np.r_[follows, seed[firsts[1:]] == seed[firsts[:-1]]]
        held = ([c[firsts[-1:]] for c in rows], bool(same[-1]))
        start, strings, own = _place_parts(rows[3])
        shared = own[firsts[:-1]] | same[:-1] | same[1:]
        for chosen, whole in ((np.flatnonzero(~first), True), (firsts[:-1][shared], False)):
            yield pa.RecordBatch.from_arrays([pa.array(c[chosen]) for c in (seed, rows[2], start, strings)] + [pa.array(np.full(len(chosen), whole))], ["seed", "row", "start", "strings", "whole"])
    if held is not None:
        start, strings, own = _place_parts(held[0][3])
        if held[1] or own[0]:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (held[0][0], held[0][2], start, strings)] + [pa.array([False])], ["seed", "row", "start", "strings", "whole"])


def _indexed(length: int):
    """Task that indexes stretches, which arrive by seed, and returns their repeats."""

    def repeats(rows):
        rows.sort(key=lambda r: r[1:4])  # text order, so an earlier position is an earlier start
        index = RunLengthIndex([r[4] for r in rows])
        found = index.repeats(length)
        runs = np.flatnonzero(np.r_[True, np.diff(found) > 1]) if len(found) else found
        counts = np.diff(np.r_[runs, len(found)])
        begins = np.cumsum([0] + [len(r[4]) for r in rows])
        places = found[runs]
        owners = index.owner[places]
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[o][2] for o in owners], pa.int64()), pa.array([rows[o][3] + p - begins[o] for o, p in zip(owners.tolist(), places.tolist())], pa.int64()), pa.array(counts, pa.int64())],
            ["row", "start", "strings"])

    def run(batches):
        waiting, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= INDEX_BYTES and row[0] != waiting[-1][0]:
                    yield repeats(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[4])
        if waiting:
            yield repeats(waiting)

    return run


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, start, strings): runs of ``length``-byte strings of ``docs`` (doc_id, row, text) that also start earlier.

    ``row`` is unique and must not change when ``docs`` is read again. It decides the
    order of rows that share a doc_id; a null doc_id comes first.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "row", "text")

    def cut(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [stretches((t.as_py() or "").encode("utf-8", "surrogatepass"), length) for t in part.column(2)]
                seed, content, place = (np.concatenate(c) for c in zip(*found))
                ids, rows = (np.repeat(part.column(i).to_numpy(zero_copy_only=False), [len(f[0]) for f in found]) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (seed, content, ids, rows, place)], ["seed", "content", "doc_id", "row", "place"])

    def slices(batches):
        for batch in batches:
            for doc_id, row, text, some in zip(*batch.columns):
                text, some = text.as_py().encode("utf-8", "surrogatepass"), some.as_py()
                place = [pa.array([n.as_py()] * len(some), pa.int64()) for n in (doc_id, row)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s["seed"] for s in some], pa.int64()), *place, pa.array([s["start"] for s in some], pa.int64()), pa.array([text[s["start"] : s["start"] + s["strings"] + length - 1] for s in some], pa.binary())],
                    ["seed", "doc_id", "row", "start", "bytes"])

    found = docs.mapInArrow(cut, "seed long, content long, doc_id long, row long, place long")
    ordered = found.repartition("seed").sortWithinPartitions("seed", "content", "doc_id", "row", "place").drop("doc_id")
    sorted_out = scratch_table(ordered.mapInArrow(_sorted_out, "seed long, row long, start long, strings long, whole boolean"), "repeat_stretches")
    open_ones = sorted_out.where("not whole").groupBy("row").agg(F.collect_list(F.struct("seed", "start", "strings")).alias("some"))
    holders = flag_rows(docs, open_ones.select("row")).where("chosen")
    texts = holders.join(open_ones, "row").select("doc_id", "row", "text", "some").mapInArrow(slices, "seed long, doc_id long, row long, start long, bytes binary")
    indexed = texts.repartition("seed").sortWithinPartitions("seed").mapInArrow(_indexed(length), "row long, start long, strings long")
    return sorted_out.where("whole").select("row", "start", "strings").union(indexed)


def without_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans, rest) of every row of ``docs``.

    ``kept`` is the UTF-8 text without the bytes covered by a ``length``-byte
    string that also starts earlier: in a smaller doc_id or further up in the same
    text. Strings are judged on the input. A null text counts as empty. A null id
    comes first. Rows that share an id, or have none, are texts of their own, in the
    order in which they are read, so the first of them keeps what the others repeat.
    Other columns are returned in the struct ``rest``, beside its number of fields. ``kept`` is binary, as a
    repeat can begin or end inside a character; with ``as_text`` it is a string
    without such halves.
    """
    others = [F.col(name) for name in docs.columns if name not in ("doc_id", "text")]
    rest = F.struct(F.lit(len(others)).alias("fields"), *others).alias("rest")
    whole = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), rest)
    whole = scratch_table(whole.withColumn("row", F.monotonically_increasing_id()), "numbered_documents")
    marks = scratch_table(repeated_strings(whole, length), "repeated_strings")
    by_row = marks.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "strings"))).alias("marks"))

    schema = T.StructType.fromDDL(f"doc_id long, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long").add("rest", whole.schema["rest"].dataType)

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text, some in zip(*batch.columns[:3]):
                text = text.as_py().encode("utf-8", "surrogatepass")
                parts, at, removed, spans = [], 0, 0, 0  # at: end of the last removed span
                for mark in some.as_py() or ():
                    start, end = mark["start"], min(mark["start"] + mark["strings"] + length - 1, len(text))
                    if start > at or not spans:
                        parts.append(text[at:start])
                        spans += 1
                        at = start
                    removed += max(end - at, 0)
                    at = max(at, end)
                kept = b"".join(parts) + text[at:]
                rows.append((doc_id.as_py(), kept.decode("utf-8", "ignore") if as_text else kept, len(text), removed, spans))
            if rows:
                kinds = [pa.int64(), pa.string() if as_text else pa.binary(), *[pa.int64()] * 3]
                found = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([*found, batch.column(3)], [*schema.fieldNames()])

    flagged = flag_rows(whole, marks.select("row"))
    marked = flagged.where("chosen").join(by_row, "row").select("doc_id", "text", "marks", "rest")
    unmarked = flagged.where("not chosen").select("doc_id", "text", F.lit(None).cast(marked.schema["marks"].dataType).alias("marks"), "rest")
    return marked.union(unmarked).mapInArrow(run, schema)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing repeated 100-byte strings leaves of every document."""
    kept = without_repeats(spark.read.parquet(table_path(source_dir, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
