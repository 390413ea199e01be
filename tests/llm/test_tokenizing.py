"""Packing and byte-level BPE against the libraries that define the ids."""

import base64
import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from churnforge.llm.byte_bpe import PATTERN, ByteBpe, encode_documents
from churnforge.llm.packing import pack_documents, piece_lengths

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
ODD_TEXTS = [
    None, "", " ", "  ", "\n \n", "a  b", "a   b \n c ", " lead", "trail ", "It's  they'll\tgo", "Ünïcödé ñandú 漢字かな 🙂🙂",
    "x" * 3000, "ab" * 700 + " tail", "1234567 12.5% foo,bar!! <|endoftext|>", "é café, ≠ x", "a  b c", "\x1c \x1d a \x85 b",
    "the the the. The, THE! (the) foo). ''s 's.", "word " * 5000,
    "İ, İ ẞ. क़, ſ't straße,, ǅ.",
]


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, "rb") as file:
        return ByteBpe(file.read())


@pytest.fixture(scope="module")
def tiktoken_encoding():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_tiktoken_and_decode_to_the_text(codec, tiktoken_encoding):
    texts = [t or "" for t in ODD_TEXTS]
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tiktoken_encoding.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sabtT.1é漢"), st.characters(exclude_categories=["Cs"])), max_size=60), min_size=1, max_size=3))
def test_any_text_equals_tiktoken(codec, tiktoken_encoding, texts):
    assert [np.frombuffer(i, "<u4").tolist() for i in codec.encode(texts)] == [tiktoken_encoding.encode_ordinary(t) for t in texts]


def test_documents_with_nulls_and_repeats(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "hello world", "y"), (2, "hello world", "y"), (None, "a", None)], "doc_id long, text string, ids string")
    rows = encode_documents(docs, RANKS).collect()
    assert sorted((r["doc_id"] or 0, bytes(r["decoded"])) for r in rows) == [(0, b"a"), (1, b""), (2, b"hello world"), (2, b"hello world")]
    assert encode_documents(docs.limit(0), RANKS).count() == 0


def test_pieces_rebuild_every_document(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(WORDS)
    plain.encode_special_tokens = True
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    pieces = {}
    packed = pack_documents(docs, WORDS).collect()
    for row in packed:
        pieces.setdefault(row["doc_id"], []).append(row)
    assert len({r["sequence_id"] for r in packed}) == len(packed)
    for number, text in enumerate(ODD_TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[number], key=lambda r: r["start"])
        assert [i for r in own for i in r["ids"]] == ids
        assert all(r["length"] == len(r["ids"]) and r["length"] & (r["length"] - 1) == 0 and r["length"] <= 4096 for r in own)
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["doc_tokens"] == len(ids) for r in own)


def test_piece_lengths_are_the_binary_form():
    assert piece_lengths(1, 4096) == [1]
    assert piece_lengths(4096 * 2 + 13, 4096) == [4096, 4096, 8, 4, 1]


def test_context_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        pack_documents(spark.createDataFrame([], "doc_id long, text string"), WORDS, context=1000)
