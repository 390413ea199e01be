"""Suffix order, matches and removed bytes against brute force."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from churnforge.llm.run_length_index import RunLengthIndex, suffix_order, without_repeats

PARTS = st.lists(st.binary(min_size=1, max_size=40).map(lambda b: bytes(c % 3 for c in b)), min_size=1, max_size=8)


@settings(max_examples=400, deadline=None)
@given(PARTS)
def test_suffix_order(parts):
    index = RunLengthIndex(parts)
    text = b"".join(parts)
    expected = sorted(range(len(text)), key=lambda i: ([c + 1 for c in text[i : index.ends[i]]], i))
    assert suffix_order(index.text, index.ends, index.owner).tolist() == expected


@settings(max_examples=600, deadline=None)
@given(PARTS, st.integers(1, 9))
def test_repeats_are_all_but_the_first(parts, length):
    expected, seen, begin = [], set(), 0
    for part in parts:
        for i in range(len(part) - length + 1):
            string = part[i : i + length]
            expected += [begin + i] if string in seen else []
            seen.add(string)
        begin += len(part)
    assert RunLengthIndex(parts).repeats(length).tolist() == expected


def brute_force(texts, length):
    seen, result = set(), {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[doc] = bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans
    return result


def test_removed_bytes_of_varied_texts(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdeéñ") for _ in range(rng.randrange(1, 9)))
    passage = [" ".join(word() for _ in range(40)) for _ in range(6)]
    texts = {i: " ".join([word() for _ in range(rng.randrange(60))] + [rng.choice(passage)[rng.randrange(60) :]] + [word() for _ in range(rng.randrange(60))]) for i in range(0, 400, 2)}
    texts |= {i + 1: texts[i] for i in range(0, 80, 4)}
    texts |= {501: "a" * 500, 503: "ab" * 300, 505: "a" * 99, 507: "a" * 100 + "b", 509: None, 511: "", 513: passage[0] * 3, 515: "ab" * 50 + "c", 517: "x" * 101}
    docs = spark.createDataFrame([(i, t, "z") for i, t in texts.items()], "doc_id long, text string, marks string")
    found = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in without_repeats(docs).collect()}
    expected = brute_force(texts, 100)
    assert sorted(found) == sorted(expected)
    assert [i for i in expected if found[i] != expected[i]] == []
    assert without_repeats(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_keep_the_first_copy(spark):
    rng = random.Random(4)
    text = lambda: "".join(rng.choice("abcdefgh ") for _ in range(150))
    twice, passage, only = text(), text(), [text() for _ in range(3)]
    rows = [(5, twice), (5, twice), (None, only[0] + passage), (None, only[1] + passage), (None, only[2] + only[2][::-1]), (7, passage)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), as_text=True).collect()
    kept = sorted((str(r["doc_id"]), r["kept"]) for r in found)
    assert kept == sorted([("5", twice), ("5", ""), ("None", only[0] + passage), ("None", only[1]), ("None", only[2] + only[2][::-1]), ("7", "")])
