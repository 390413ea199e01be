"""Fingerprints against a plain construction of the edited texts, and their sense of order."""

import hashlib
import random

import numpy as np

from churnforge.llm import order_minhash as omh


def test_order_counts_and_repeats_count():
    rng = random.Random(2)
    words = [f"w{rng.randrange(500)}" for _ in range(400)]
    text, moved = " ".join(words), " ".join(words[200:] + words[:200])
    near = " ".join(w if i % 40 else "new" for i, w in enumerate(words))
    same = lambda a, b: omh.likeness(omh.fingerprint(a), omh.fingerprint(b))
    assert same(text, text) == 1
    assert same(text, moved) < same(text, near) + 0.2 and same(text, moved) < 0.75
    assert same(text, " ".join(rng.sample(words, 400))) < 0.1
    assert same("a b c " * 3, "a b c " * 30) < 1
    assert not omh.fingerprint("").any() and omh.fingerprint("one").any()


def test_long_texts_equal_one_pass(monkeypatch):
    text = " ".join(str(i * 7919 % 1000) for i in range(3000))
    whole = omh.fingerprint(text)
    monkeypatch.setattr(omh, "COLUMNS", 97)
    assert np.array_equal(whole, omh.fingerprint(text))


def test_edited_texts_and_neighbours(spark):
    rng = random.Random(4)
    texts = {i * 3: " ".join(rng.choice("abcdefgh") * 3 for _ in range(rng.randrange(60))) for i in range(300)}
    texts |= {7: "é漢字🙂 a b c d e f", 8: "", 2**60: "x"}
    rows = [(i, t or None, "z") for i, t in texts.items()]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {r["doc_id"]: r for r in omh.fingerprint_documents(docs).collect()}
    order = sorted(texts)
    assert sorted(found) == order
    for i, doc in enumerate(order):
        text, after = texts[doc], texts[order[(i + 1) % len(order)]]
        cut = len(text) // 4
        edited, row = text[: len(text) - cut] + after[:cut], found[doc]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == omh.fingerprint(text).tobytes().hex() and row["edited_fingerprint"] == omh.fingerprint(edited).tobytes().hex()
        assert row["near_next"] == omh.likeness(omh.fingerprint(text), omh.fingerprint(after))


def test_repeated_single_and_missing_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "c d"), (1, "c d"), (None, None)], "doc_id long, text string")
    assert omh.fingerprint_documents(docs).count() == 4
    assert omh.fingerprint_documents(docs.where("doc_id = 1").limit(1)).first()["near_next"] == 1
    assert omh.fingerprint_documents(docs.limit(0)).count() == 0
