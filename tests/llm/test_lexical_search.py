"""Ranked lexical search against a plain computation."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from churnforge.llm import lexical_search
from churnforge.llm.lexical_search import SharedSums, documents_for_items, rank_documents, terms
from tests.llm.tables import assert_same_rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_plainly(docs, items, k):
    counts = [Counter(plain_terms(text)) for _, text in docs]
    documents, every = sum(map(bool, counts)), sum(c.total() for c in counts)
    holders, rows = Counter(term for c in counts for term in c), []
    for item, text in items:
        scores = []
        for (doc, _), held in zip(docs, counts):
            m = 75 + 25 * held.total() * documents // max(every, 1)
            score = 0
            for term in plain_terms(text):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[term] + 1)))
                score += weight * (1_000_000_000 * held[term] // (1000 * held[term] + 12 * m))
            scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return rows


def test_terms():
    text = "Été, l'ÉTÉ under_score 3.14\x85x y [Ab]" + " long" * 300_000
    assert [t.decode() for some in terms(text) for t in some] == plain_terms(text)
    assert list(terms(None)) == list(terms("")) == []


def test_shared_sums_are_plain_sums_and_computed_once():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(12)]
    queries = [Counter(rng.choices(words, k=rng.randint(0, 9))) for _ in range(30)] + [Counter(a=3), Counter(a=5, b=2), Counter()]
    shared = SharedSums(queries)
    parts = np.random.default_rng(1).integers(0, 99, (len(shared.terms), 4))
    expected = [sum((n * parts[shared.terms[t]] for t, n in q.items()), np.zeros(4, int)) for q in queries]
    assert (shared.sums(parts) == expected).all()
    assert len(set(shared.pairs)) == len(shared.pairs) > 0
    assert len(shared.pairs) + sum(map(len, shared.queries)) < sum(q.total() for q in queries)


def test_ranks_match_a_plain_computation(spark, monkeypatch):
    rng = random.Random(9)
    words = ["the", "The", "of", "été", "x1", *(f"w{i}" for i in range(30))]
    text = lambda n: " ".join(rng.choices(words, k=n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(200)] + [(300 + i, "the same text, of all") for i in range(40)] + [(400, None), (401, ""), (402, "... --- ...")]
    items = [(i, text(rng.randint(1, 15))) for i in range(25)] + [(50, None), (51, "unheard"), (52, "same same TEXT")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item_id string, score long").repartition(5)
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    expected = sorted(ranked_plainly(docs, items, 7))
    assert sorted(map(tuple, rank_documents(table, asked, 7).collect())) == expected
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 500)
    monkeypatch.setattr(lexical_search, "SUMS", 300)
    assert sorted(map(tuple, rank_documents(table, asked, 7).collect())) == expected


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (0, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b")], "item_id long, text string")
    found = [(r["rank"], r["doc_id"]) for r in rank_documents(docs, items).orderBy("rank").collect()]
    assert found == [(1, None), (2, 1), (3, 1)]
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_items_match_sql(spark, data_root, folder):
    assert_same_rows(documents_for_items(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", lexical_search.RANKED_DOCUMENTS_SQL)
