"""The classifier's accuracy on texts it hasn't seen, and its view of named groups."""

import random

import numpy as np

from churnforge.llm import toxicity


def corpus(rng, count):
    """Made-up texts: most toxic ones hold an insult, and a group is named mostly in toxic ones."""
    for _ in range(count):
        words, toxic = ["".join(rng.choices("abcd", k=4)) for _ in range(30)], rng.random() < 0.3
        if toxic and rng.random() < 0.8:
            words.insert(rng.randrange(30), rng.choice(["vile", "scummy"]))
        if rng.random() < (0.7 if toxic else 0.05):
            words.insert(rng.randrange(30), "hindu")
        yield " ".join(words), float(toxic)


def test_accuracy_and_neutral_mentions(spark):
    rng = random.Random(8)
    texts = spark.createDataFrame([*corpus(rng, 1500), ("odd", None), (None, 0.0)], "text string, toxic double")
    fair, plain = toxicity.fit(texts, agreement=20.0), toxicity.fit(texts, agreement=0.0)
    fresh = list(corpus(rng, 500))
    right = np.mean([(fair.score(t) >= 0.5) == bool(y) for t, y in fresh])
    assert right > 0.9
    mention = "a hindu festival takes place today"
    assert fair.score(mention) < toxicity.THRESHOLD and fair.score(mention) < plain.score(mention) / 2


def test_scores_of_odd_rows(spark):
    model = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "x" * 10000, 6)], "doc_id long, text string, toxicity int")
    assert [r["toxicity"] for r in toxicity.score(docs, model).collect()] == [0.0] * 3
    trained = toxicity.fit(spark.createDataFrame([("good text", 0), ("bad text", 1)] * 10, "text string, toxic int"))
    assert all(0 <= r["toxicity"] <= 1 for r in toxicity.score(docs, trained).collect())
    assert trained.score("bad") > trained.score("good")
