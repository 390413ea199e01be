"""Ranked lexical search for many queries at once, sharing what they have in common.

Queries that hold the same terms add up the same numbers for every document. So
runs of terms that several queries share are found first, pair by pair: a pair of
neighbours that stands in two queries or more becomes a node, which can be part of
further pairs. The nodes form a graph in which each partial sum of a document is
computed once and then used by every query above it.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge.scratch import scratch_table
from churnforge.session import table_path

PASS_BYTES = 8 << 20  # query text that one pass over the documents answers, about
SUMS = 4_000_000  # partial sums that a task holds at a time
BLOCK = 1 << 20
#: Every byte that can't be part of a term becomes a space, and A-Z become a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
NO_ID = -(2**63)  # stands for a missing doc_id, which comes first among equal scores

RANKED_DOCUMENTS_SQL = r"""
with words as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) term from documents
), tf as (select doc_id, term, count(*) tf from words group by all),
lengths as (select doc_id, count(*) n from words group by all),
corpus as (select count(*) docs, sum(n)::bigint terms from lengths),
weights as (select term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::bigint w from tf, corpus group by term, docs),
asked as (
    select item_id, term, count(*) times from (
        select item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) term from benchmark) group by all
), scored as (
    select item_id, doc_id, sum(times * w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))))::bigint score
    from asked join tf using (term) join weights using (term) join lengths using (doc_id), corpus group by all
)
select item_id, (row_number() over best)::int "rank", doc_id, score from scored where score > 0
window best as (partition by item_id order by score desc, doc_id)
qualify row_number() over best <= 20
"""


def terms(text: str | None):
    """The text's terms as UTF-8, in lists of one for each megabyte or so."""
    folded = (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + BLOCK)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


class SharedSums:
    """Queries as sums over a graph of shared nodes; the first nodes are the terms themselves."""

    def __init__(self, queries: list[Counter]):
        holders = Counter(term for query in queries for term in query)
        ordered = sorted(holders, key=lambda term: (-holders[term], term))
        self.terms = {term: place for place, term in enumerate(ordered)}
        self.pairs: list[tuple[int, int]] = []  # node len(terms) + i is the sum of the two nodes of pair i
        # Terms of many queries stand first, so queries that share them have equal neighbours.
        self.queries = [sorted(self.terms[term] for term in query.elements()) for query in queries]
        while self._join_pairs():
            pass

    def _join_pairs(self) -> bool:
        """Give each pair of neighbours that several queries hold a node of its own; False if there is none."""
        seen = Counter(pair for query in self.queries for pair in set(zip(query, query[1:])))
        shared = {pair for pair, count in seen.items() if count > 1}
        nodes: dict[tuple[int, int], int] = {}
        for number, query in enumerate(self.queries):
            joined, place = [], 0
            while place < len(query):
                pair = tuple(query[place : place + 2])
                # Where pairs overlap, the one that more queries share is joined.
                if pair in shared and seen[pair] >= seen.get(tuple(query[place + 1 : place + 3]), 0):
                    joined.append(nodes.setdefault(pair, len(self.terms) + len(self.pairs) + len(nodes)))
                    place += 2
                else:
                    joined.append(query[place])
                    place += 1
            self.queries[number] = joined
        self.pairs += nodes
        return bool(nodes)

    def sums(self, parts: np.ndarray) -> np.ndarray:
        """Queries x documents from terms x documents."""
        known = len(self.terms)
        nodes = np.empty((known + len(self.pairs), parts.shape[1]), np.int64)
        nodes[:known] = parts
        for place, (one, other) in enumerate(self.pairs, known):
            np.add(nodes[one], nodes[other], out=nodes[place])
        return np.array([nodes[query].sum(axis=0) for query in self.queries]).reshape(-1, parts.shape[1])


def _counted(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, counts): every document's number of terms and how often it holds the known ones."""
    spread = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches):
        known = spread.value
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                lengths, found, counts, ends = [], [], [], [0]
                for text in part.column(1):
                    held = Counter()
                    for some in terms(text.as_py()):
                        held.update(some)
                    lengths.append(held.total())
                    both = held.keys() & known.keys()
                    found.extend(map(known.__getitem__, both))
                    counts.extend(map(held.__getitem__, both))
                    ends.append(len(found))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c, t)) for c, t in ((found, pa.int32()), (counts, pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, length long, terms array<int>, counts array<long>"
    )


def _answered(docs: DataFrame, queries: list[tuple[int, str]], k: int) -> DataFrame:
    """(query, doc_id, score): the ``k`` best documents of each task for the queries of one pass, by number."""
    shared = SharedSums([sum((Counter(some) for some in terms(text)), Counter()) for _, text in queries])
    counted = scratch_table(_counted(docs, shared.terms), "term_counts")
    documents, all_terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.full(len(shared.terms), math.floor(1000 * math.log(2 * documents + 2)), np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
    spread = docs.sparkSession.sparkContext.broadcast((shared, weights))

    def run(batches):
        shared, weights = spread.value
        size = len(shared.queries)
        best = [np.empty(0, np.int64)] * 3  # query, doc_id, score
        least = np.ones(size, np.int64)  # the k-th best score of each query so far
        step = max(1, SUMS // (len(shared.terms) + len(shared.pairs) + 1))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                ids, length = (part.column(i).to_numpy() for i in (0, 1))
                term, tf = (part.column(i).flatten().to_numpy() for i in (2, 3))
                owner = np.repeat(np.arange(len(part)), part.column(2).value_lengths().to_numpy())
                m = 75 + 25 * length * documents // max(all_terms, 1)
                parts = np.zeros((len(weights), len(part)), np.int64)
                parts[term, owner] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[owner]))
                scores = shared.sums(parts)
                query, doc = np.nonzero(scores >= least[:, None])
                if len(query):
                    best = [np.concatenate(c) for c in zip(best, (query, ids[doc], scores[query, doc]))]
                    order = np.lexsort((best[1], -best[2], best[0]))
                    place = np.arange(len(order)) - np.searchsorted(best[0][order], best[0][order])
                    best = [c[order[place < k]] for c in best]
                    full = np.flatnonzero(np.bincount(best[0], minlength=size) == k)
                    least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["query", "doc_id", "score"])

    return counted.mapInArrow(run, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for every row (item_id, text) of ``queries``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case. A document's score adds up, over the query's terms with repeats, the
    term's rarity times its saturated count in the document, in whole numbers.
    Only scores above 0 count, ties go to the smaller doc_id, and fewer documents
    are returned where there are no more. A null text has no terms; a document
    without an id comes first among ties. Repeated documents count each. Equal queries
    with one item_id are answered once. Other columns are ignored.

    Queries are answered in passes over the documents, as many as their text takes
    at ``PASS_BYTES`` each, so what a task holds doesn't grow with their number.
    """
    asked = queries.select("item_id", "text").distinct()
    passes = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PASS_BYTES)
    found = None
    for number in range(passes):
        some = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id", "text").collect()
        named = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(some)], "query long, item_id long")
        answer = _answered(docs, [tuple(row) for row in some], k)
        best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        answer = answer.withColumn("rank", best).where(F.col("rank") <= k).join(named, "query")
        answer = answer.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
        found = answer if found is None else found.union(answer)
    return found


def documents_for_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    docs, items = (spark.read.parquet(table_path(source_dir, name)) for name in ("documents", "benchmark"))
    return rank_documents(docs, items)
