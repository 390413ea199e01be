"""Words of any length are hashed as a whole."""

from churnforge.llm import words


def test_long_words_are_not_cut(monkeypatch):
    texts = [b"ab " + b"xyz" * 9 + b" cd  ef", b"q" * 40, b" " * 20 + b"r" * 16 + b"\n" + b"s" * 17 + b"\tt", b"u" * 33 + b" ", b"a b c d e f g h i j k l"]
    whole = [words.hashed_words(t) for t in texts]
    monkeypatch.setattr(words, "_BLOCK", 16)
    for text, (hashes, endings) in zip(texts, whole):
        found = words.hashed_words(text)
        assert len(hashes) == len(text.split())
        assert found[0].tolist() == hashes.tolist() and found[1].tolist() == endings.tolist()
