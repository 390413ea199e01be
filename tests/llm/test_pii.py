"""Standard spans against the plain regular expressions, and discovery from context."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from churnforge.llm import pii

PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def luhn(digits):
    values = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def plain_spans(text):
    spans = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = (True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True, 14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15)
            if fits[kind]:
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="a1234567890..@@-+ ()é\n", max_size=80))
def test_spans_equal_plain_patterns(text):
    assert pii.standard_spans(text) == plain_spans(text)


# All identifiers below are made up for the tests.
def test_known_forms():
    text = "é a.b@c.de, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111 +1 (389) 555-5010 a@b@c.d.e 1.2.3.4.5.6.7.8"
    assert pii.standard_spans(text) == plain_spans(text)
    assert [k for _, k, _ in pii.standard_spans(text)] == [0, 1, 2, 3, 0, 1, 1]


def test_context_reveals_local_numbers_and_leaves_others_alone(spark):
    texts = [f"please call me +1 (389) 555-50{i:02} today" for i in range(30)] + ["please call me (389) 555-7777 today", "the order number 389-555-7777-1 was paid", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long, more string")
    found = {r["doc_id"]: r for r in pii.personal_data(docs).collect()}
    assert [tuple(m) for m in found[30]["more"]] == [(15, 3, 29)]
    assert not any(found[i]["more"] for i in found if i != 30) and len(found) == len(texts)
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs.drop("more")).collect()}
    assert clean[30] == clean[0] == "please call me [phone] today" and clean[31] == texts[31] and clean[32] is None and clean[33] == ""
    assert pii.personal_data(docs.limit(0)).count() == 0


def test_masking_keeps_repeated_rows_and_ids(spark):
    texts = [f"please call me +1 (389) 555-50{i:02} today" for i in range(30)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(7, "please call me (389) 555-7777 today", "y")] * 3 + [(None, "please call me (389) 555-7777 today", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, more string")
    masked = pii.redact(docs)
    assert masked.columns == docs.columns
    assert sorted(map(str, masked.collect())) == sorted(str(r) for r in spark.createDataFrame([(i, "please call me [phone] today", m) for i, _, m in rows], docs.schema).collect())


def test_context_shared_with_order_numbers_reveals_nothing(spark):
    texts = [f"the number is +1 (389) 555-50{i:02} for you" for i in range(9)] + [f"the number is 2024-1107-{i:02} for you" for i in range(11)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert not any(r["more"] for r in pii.personal_data(docs).collect())


def test_revealed_numbers_reveal_others(spark):
    texts = [f"please call me +1 (389) 555-50{i:02} today" for i in range(90)]
    texts += [f"{before} (389) 555-70{i:02} {after}" for i in range(9) for before, after in (("please call me", "today"), ("my new line", "works"))]
    texts += ["my new line (389) 555-8888 works"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["doc_id"] for r in pii.personal_data(docs).orderBy("doc_id").collect() if r["more"]] == list(range(90, 109))


def test_only_whole_words_are_context():
    assert pii._contexts("my own number 1234567 is new", 14, 21) == ["own number _", "['number']_['is']"]
    long = "x" * 200
    for text in (f"{long} number 1234567 {long}", f"{long}number 1234567 {long}"):
        at = text.index("1234567")
        assert pii._contexts(text, at, at + 7) == []
    text = f"{long} call {'y' * 57} 1234567 is"
    assert pii._contexts(text, 264, 271) == [f"['{'y' * 57}']_['is']"]
