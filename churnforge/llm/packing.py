"""Packing by powers of two: documents become training sequences without padding.

A document's tokens are cut into pieces whose lengths are the powers of two of
its length's binary form (full contexts first, then the rest in descending
order). Every piece is a sequence of its own, so none crosses documents and none
is padded. Sequences of equal length form a bucket, from which a trainer draws
batches with a fixed number of tokens.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from functools import cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.session import table_path

END_ID = 2
CONTEXT = 4096
CACHE_WORDS = 1_000_000
PART_CHARACTERS = 1_000_000  # text whose new words are encoded together, about
BUCKET_PARTS = 16  # parts of each length's bucket, so that no task gets all sequences of one length
TAIL = ".,;:!?#$%&*|"

_encoders: dict[int, WordEncoder] = {}


@cache
def _stays_letter(character: str) -> bool:
    """Whether the character is a letter and its normal form in lower case has letters only."""
    return character.isalpha() and unicodedata.normalize("NFC", character).lower().isalpha()


def _blocks(text: str):
    """The text cut at spaces into blocks of about ``PART_CHARACTERS``; the spaces at the cuts are left out."""
    start = 0
    while len(text) - start > PART_CHARACTERS and (end := text.find(" ", start + PART_CHARACTERS)) >= 0:
        yield text[start:end]
        start = end + 1
    yield text[start:]


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Each distinct word is encoded once and remembered (at most ``CACHE_WORDS``
    of them), which gives the ids the tokenizer gives for the whole text.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text in a document
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words made of letters only: one call for all, cut after the ids that end a word.

        Empty if the tokenizer cut some word (a letter can become two characters in lower case).
        """
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        cuts = [0, *(4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()]
        coded = ids.tobytes()
        return [coded[a:b] for a, b in zip(cuts, cuts[1:])] if len(cuts) == len(words) + 1 else []

    def learn(self, texts: list[str]) -> None:
        """Encode the words of ``texts`` that aren't known yet, all in a few calls."""
        known, words = self.known, set()
        for text in texts:
            for block in _blocks(text):
                words.update(block.replace("\n", " ").split(" "))
        if len(known) > CACHE_WORDS:
            known.clear()
        new = set(filterfalse(known.__contains__, words))
        plain = {word for word in new if word.isalpha() and (word.isascii() or all(map(_stays_letter, word)))}
        ended = []  # words that are a stem and closing marks: the two never merge
        for word in new - plain:
            stem = word.rstrip(TAIL)
            if stem and stem != word and _stays_letter(stem[-1]):
                ended.append((word, stem, word[len(stem) :]))
        stems = set(filterfalse(known.__contains__, [part for _, *parts in ended for part in parts]))
        plain.update(word for word in stems if word.isalpha() and (word.isascii() or all(map(_stays_letter, word))))
        plain = list(plain)
        known.update(zip(plain, self._encode_letters(plain)))
        rest = list(filterfalse(known.__contains__, (new | stems).difference(word for word, _, _ in ended)))
        for word, coded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[word] = np.array(coded.ids, "<u4").tobytes()
        for word, stem, tail in ended:
            known[word] = known[stem] + known[tail]

    def __call__(self, text: str) -> bytes:
        """Ids of a text whose words are known, as little-endian unsigned 32-bit integers."""
        return b"".join(self.known[word] for block in _blocks(text) for word in block.replace("\n", " ").split(" "))


def piece_lengths(tokens: int, context: int) -> list[int]:
    """Powers of two that add up to ``tokens``, none above ``context``, in descending order."""
    rest = tokens % context
    return [context] * (tokens // context) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def _parts(texts: list[str]):
    """(first, end) of neighbouring texts of about ``PART_CHARACTERS`` together."""
    first, size = 0, 0
    for place, text in enumerate(texts):
        size += len(text)
        if size >= PART_CHARACTERS:
            yield first, place + 1
            first, size = place + 1, 0
    if first < len(texts):
        yield first, len(texts)


def pack_documents(docs: DataFrame, model_path: str, context: int = CONTEXT, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, ids (unless left out), sequence_id, offset.

    ``model_path`` is a tokenizers JSON file whose pieces end at white space;
    ``end_id`` closes every document. ``context`` must be a power of two. A null
    or empty text becomes a single end id, so every row has at least one piece.
    Repeated rows are packed each; other columns are ignored.
    """
    if context < 1 or context & (context - 1):
        raise ValueError("context must be a power of two")
    with open(model_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(content := file.read())
    name = zlib.crc32(content.encode())
    closing = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encode = _encoders.get(name) or _encoders.setdefault(name, WordEncoder(model.value))
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [text or "" for text in batch.column(1).to_pylist()]
            for first, end in _parts(texts):
                encode.learn(texts[first:end])
                rows, coded = [], []
                for doc_id, text in zip(doc_ids[first:end], texts[first:end]):
                    ids = encode(text) + closing
                    tokens, start = len(ids) // 4, 0
                    if with_ids:
                        coded.append(ids)
                    for length in piece_lengths(tokens, context):
                        rows.append((doc_id, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), tokens))
                        start += length
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                if with_ids:
                    values = pa.array(np.frombuffer(b"".join(coded), "<i4"))
                    lengths = columns[2].to_numpy()
                    columns.append(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    schema = ", ".join(f"{name} {'array<int>' if name == 'ids' else 'long'}" for name in names)
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def bucket_lengths(pieces: DataFrame) -> DataFrame:
    """``pieces`` dealt into buckets of one length each, and numbered anew so that a bucket's sequences follow one another."""
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(BUCKET_PARTS))
    dealt = pieces.repartition("length", part).sortWithinPartitions("length", "doc_id", "start")
    return dealt.withColumn("sequence_id", F.monotonically_increasing_id())


def write_length_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length, for trainers that draw equal lengths."""
    bucket_lengths(pieces).write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's tokens lie after packing into sequences of at most 4,096."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bucket_lengths(pack_documents(spark.read.parquet(table_path(source_dir, "documents")), model, with_ids=False))
