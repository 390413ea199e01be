"""The hidden Markov model against sums over all state paths, and the scores against plain counting."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from churnforge.llm import hidden_markov as hmm


@pytest.fixture
def small_model():
    draw = np.random.default_rng(1)
    return hmm.Model.from_counts(draw.random(3), draw.random((3, 3)), draw.random((5, 3)))


def paths(model, codes):
    """Every state path with its joint probability."""
    for path in product(range(3), repeat=len(codes)):
        chance = model.start[path[0]] * model.emits[codes[0], path[0]]
        for a, b, code in zip(path, path[1:], codes[1:]):
            chance *= model.moves[a, b] * model.emits[code, b]
        yield path, chance


SEQUENCES = [np.array(s, "<u2") for s in ([0, 1, 4, 2], [3], [2, 2, 2, 1, 0], [1, 3])]


def test_likelihood_is_the_sum_over_paths(small_model):
    expected = [math.log10(sum(c for _, c in paths(small_model, s))) for s in SEQUENCES]
    assert np.allclose(hmm.log10_likelihoods(small_model, SEQUENCES), expected)


def test_expected_counts_are_path_averages(small_model):
    start, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for codes in SEQUENCES:
        every = list(paths(small_model, codes))
        total = sum(c for _, c in every)
        for path, chance in every:
            start[path[0]] += chance / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += chance / total
            for code, state in zip(codes, path):
                emits[code, state] += chance / total
    for found, expected in zip(hmm.expected_counts(small_model, [run for s in SEQUENCES for run in hmm.training_runs(s)]), (start, moves, emits)):
        assert np.allclose(found, expected)


def test_long_texts_count_every_token_and_move_once(small_model):
    texts = [np.random.default_rng(n).integers(0, 5, n).astype("<u2") for n in (1, 2, 256, 257, 258, 1500)]
    runs = [run for t in texts for run in hmm.training_runs(t)]
    start, moves, emits = hmm.expected_counts(small_model, runs)
    assert np.isclose(start.sum(), len(texts)) and np.isclose(moves.sum(), sum(len(t) - 1 for t in texts))
    assert np.allclose(emits.sum(axis=1), np.bincount(np.concatenate(texts), minlength=5))
    whole = hmm.expected_counts(small_model, [(t, False) for t in texts])  # cutting hardly changes what is expected
    assert all(np.allclose(a, b, rtol=0.01) for a, b in zip((start, moves, emits), whole))


def test_scores_of_odd_rows(spark):
    texts = ["The cat sat", "the dog  sat\ton the mat", None, "", "unseen wordforms", "the cat sat", "cat " * 5000]
    rows = [(i, texts[i % 7], i % 7 == 4, "x") for i in range(35)] + [(None, "the", None, "y"), (1, "the", False, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, n_tokens string").na.fill(False)
    found = hmm.score_texts(docs).collect()
    counts = Counter(w for _, t, held, _ in rows if not held for w in [*(t or "").lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for r in found:
        assert r["train_tokens"] == total and r["score"] < 0
        if r["doc_id"] not in (None, 1):
            words = [*(texts[r["doc_id"] % 7] or "").lower().split(), None]
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
            assert (r["n_tokens"], r["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
            assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    assert hmm.score_texts(docs.limit(0)).count() == 0


def test_words_of_every_kind_meet_their_counts(spark, monkeypatch):
    monkeypatch.setattr(hmm, "COMMON_WORDS", 3)
    texts = ["a a b c", "b d e e", "f"]
    docs = spark.createDataFrame([(i, t, zlib.crc32(t.encode()) < 0) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    counts = Counter(w for t in texts for w in [*t.split(), None])
    for r in hmm.score_texts(docs).collect():
        base = sum(math.log10((counts[w] + 0.1) / (12 + 0.1 * (len(counts) + 1))) for w in [*texts[r["doc_id"]].split(), None])
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["n_known"] == r["n_tokens"]
