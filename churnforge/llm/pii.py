"""Personal data: fixed patterns, and identifiers that their context gives away.

Emails, IP addresses, card and phone numbers of standard form are found by
pattern. They seed a bootstrap: the words around them become lexical patterns,
and Spark scores the graph between patterns and the values seen in them. A
pattern is worth the share of its distinct values that are believed to be
personal data. Once a pattern is worth enough, its other values count as personal
data too, though no fixed pattern knows them (a phone number without its country
code, say). Each is believed as much as the pattern was worth before it came in,
and helps to judge other patterns in the next round.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.scratch import scratch_table
from churnforge.session import table_path

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_VALUES = 5  # distinct values a lexical pattern needs before it counts
CONFIDENCE = 0.8
CONTEXT = 60  # characters on either side of a value in which its context stands

_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMBER_LIKE = re.compile(r"(?<!\S)[(\[\"']?\+?[0-9(][0-9().\-/:]*(?: [0-9(][0-9().\-/:]*)*")
_AT_LIKE = re.compile(r"(?<!\S)\S+(?:@|\[at\]|\(at\))\S+", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(d)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(map(int, doubled))) % 10 == 0


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def standard_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of personal data of standard form, in order."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found[0].split(".")):
            spans.append((found.start(), 1, found.end()))
    for found in _CARD.finditer(text):
        if len(found[0]) >= 14:
            digits = found[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((found.start(), 2, found.end()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 10 <= sum("0" <= c <= "9" for c in found[0]) <= 15:
                spans.append((found.start(), 3, found.end()))
    return sorted(spans)


def _candidates(text: str, known: list[tuple[int, int, int]]):
    """Values shaped somewhat like personal data that no standard pattern covers."""
    at = 0
    found = [*_NUMBER_LIKE.finditer(text), *(_AT_LIKE.finditer(text) if "@" in text or "at" in text else ())]
    for value in sorted(found, key=re.Match.start):
        while at < len(known) and known[at][2] <= value.start():
            at += 1
        digits = sum("0" <= c <= "9" for c in value[0])
        kind = 0 if not value[0][-1].isdigit() and digits < 7 else 3 if 7 <= digits <= 13 else 2 if 14 <= digits <= 19 else None
        if kind is not None and (at == len(known) or known[at][0] >= value.end()):
            yield value.start(), kind, value.end()


def _contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a value: the two words before it, and the word on either side.

    Only words that stand whole within ``CONTEXT`` characters of the value count; a
    longer one is no word that values share.
    """
    begin, stop = max(0, start - CONTEXT), end + CONTEXT
    before, after = text[begin:start].lower().split(), text[end:stop].lower().split()
    if begin and before and not (text[begin - 1].isspace() or text[begin].isspace()):
        del before[0]
    if len(after) == 1 and stop < len(text) and not (text[stop - 1].isspace() or text[stop].isspace()):
        del after[0]
    before, after = before[-2:], after[:1]
    return [p for p, full in ((" ".join(before) + " _", len(before) == 2), (f"{before[-1:]}_{after}", before and after)) if full]


def mentions(docs: DataFrame) -> DataFrame:
    """Each row's id, standard spans, and the surroundings of every value that is or may be personal data."""

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = []
                for doc_id, text in zip(batch.column(0).slice(at, 512), batch.column(1).slice(at, 512)):
                    text = text.as_py()
                    known = standard_spans(text)
                    seen = [(True, s) for s in known] + [(False, s) for s in _candidates(text, known)]
                    rows.append((
                        doc_id.as_py(), [{"start": s, "kind": k, "end": e} for s, k, e in known],
                        [{"seed": seed, "start": s, "kind": k, "end": e, "value": text[s:e].lower(), "patterns": _contexts(text, s, e)} for seed, (s, k, e) in seen],
                    ))
                ids, spans, values = zip(*rows)
                span = [("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]
                value = [("seed", pa.bool_()), *span, ("value", pa.string()), ("patterns", pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(spans, pa.list_(pa.struct(span))), pa.array(values, pa.list_(pa.struct(value)))], ["doc_id", "spans", "mentions"])

    span = "start: bigint, kind: int, end: bigint"
    schema = f"doc_id long, spans array<struct<{span}>>, mentions array<struct<seed: boolean, {span}, value: string, patterns: array<string>>>"
    whole = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return whole.mapInArrow(run, schema)


def discovered(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(value, kind) of unseen identifiers, from the graph of lexical patterns and values in ``found``."""
    each = found.select(F.explode("mentions").alias("m")).select("m.seed", "m.kind", "m.value", F.explode("m.patterns").alias("pattern"))
    edges = scratch_table(each.groupBy("pattern", "kind", "value").agg(F.max("seed").alias("seed")), "pii_edges")
    belief = edges.where("seed").select("kind", "value", F.lit(1.0).alias("belief")).distinct()
    for _ in range(rounds):
        believed = edges.join(belief, ["kind", "value"], "left")
        patterns = believed.groupBy("pattern", "kind").agg(F.count("*").alias("values"), F.sum(F.coalesce("belief", F.lit(0.0))).alias("worth"))
        # A value of another kind in the same surroundings speaks against the pattern.
        everything = patterns.groupBy("pattern").agg(F.sum("values").alias("all_values"))
        worth = patterns.join(everything, "pattern").where(F.col("values") >= LEAST_VALUES)
        worth = worth.select("pattern", "kind", (F.col("worth") / F.col("all_values")).alias("worth")).where(F.col("worth") >= CONFIDENCE)
        # Only new values, at what they are worth now: a pattern must not raise itself through the values it brought in.
        fresh = edges.join(belief, ["kind", "value"], "left_anti").join(worth, ["pattern", "kind"])
        fresh = fresh.groupBy("kind", "value").agg(F.max("worth").alias("belief"))
        belief = scratch_table(belief.union(fresh), "pii_beliefs")
    fresh = belief.where("belief < 1")  # a pattern that brings in a value holds one it didn't know, so it is worth less than 1
    return fresh.select("value", "kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, more): standard spans of every row, and those that only their context reveals.

    Spans are (start, kind, end) in code points, end exclusive; kinds are numbered
    as in ``KINDS``. A null text counts as empty. Repeated rows are returned each;
    other columns are ignored.
    """
    found = scratch_table(mentions(docs).withColumn("row", F.monotonically_increasing_id()), "pii_mentions")
    values = scratch_table(discovered(found), "pii_values")
    open_mentions = found.select("row", F.inline("mentions")).where("not seed")
    more = open_mentions.join(values, ["value", "kind"]).groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "kind", "end"))).alias("more"))
    return found.join(more, "row", "left").select("doc_id", "spans", F.coalesce("more", F.array().cast("array<struct<start: bigint, kind: int, end: bigint>>")).alias("more"))


def _listed(spans: F.Column) -> F.Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, as in ``[email]``.

    A null text stays null. Ids may be null or repeat; repeated rows are returned each.
    """
    row_key = F.xxhash64("doc_id", "text")  # equal rows hold the same spans
    found = personal_data(docs.select(row_key.alias("doc_id"), "text")).where("size(more) > 0")
    found = scratch_table(found.select(F.col("doc_id").alias("row_key"), "more").dropDuplicates(["row_key"]), "pii_more")
    rows = docs.select(F.struct("*").alias("doc"), row_key.alias("row_key"))
    joined = rows.join(found, "row_key", "left")

    @F.udf("string")
    def blank(text, more):
        if text is None:
            return None
        parts, at = [], 0
        for start, kind, end in sorted(standard_spans(text) + [tuple(m) for m in more or ()]):
            if start >= at:
                parts += text[at:start], f"[{KINDS[kind]}]"
            at = max(at, end)
        return "".join(parts) + text[at:]

    masked = joined.withColumn("masked", blank("doc.text", "more"))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select([changed.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns])


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the standard spans, and all spans."""
    found = personal_data(spark.read.parquet(table_path(source_dir, "documents")))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    every = F.array_sort(F.concat("spans", "more"))
    return found.select("doc_id", *map(number, range(4)), F.sha2(_listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"), _listed(every).alias("spans"))
