"""From raw documents to training sequences, in five stages.

Each stage reads what its predecessor kept, as written to a table, and returns
documents (doc_id, text, lang, source, n_chars); the last returns packed token
sequences. Toxic documents go first, so they can't stand for a group of near
duplicates. Whole copies go before repeated passages, so that a passage's first
occurrence isn't in a document that a later stage drops. Personal data is masked in
the text that will be trained on, and packing comes last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm import packing, pii, run_length_index, simhash, toxicity
from churnforge.scratch import scratch_table
from churnforge.session import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels doesn't find toxic."""
    labels = spark.read.parquet(table_path(source_dir, "labels")).where(~toxicity.held_out())
    scored = toxicity.score(docs, toxicity.fit(toxicity.training_sample(docs, labels)))
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, if any has an id."""
    return simhash.without_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_bits=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without passages of 100 bytes or more that stand earlier too; characters cut in half go as well."""
    kept = run_length_index.without_repeats(docs.select(COLUMNS), as_text=True)
    texts = kept.select("doc_id", F.col("kept").alias("text"), "rest.lang", "rest.source")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts with emails, IP addresses, card and phone numbers replaced by their kind."""
    return pii.redact(docs.select(COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token sequences of at most 4,096 ids, each from one document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``source_dir``; return the packed sequences."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, source_dir), f"corpus_{name}")
    return docs
