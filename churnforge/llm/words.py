"""Words of UTF-8 texts as arrays of 64-bit hashes, computed without a loop over words."""

from __future__ import annotations

import re

import numpy as np

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_tables: list[np.ndarray] = []


def _powers(count: int) -> list[np.ndarray]:
    """The first powers of the hash base and of its inverse; the tables grow to the longest text block seen."""
    if not _tables or len(_tables[0]) < count:
        size = max(_BLOCK, 1 << (count - 1).bit_length())
        _tables[:] = [np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)]) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _tables


_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64)
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_NEXT_SPACE = re.compile(rb"[ \t-\r]")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


class Substrings:
    """Hashes of any substrings of one byte array, each in constant time."""

    def __init__(self, octets: np.ndarray):
        powers, self.inverse = _powers(len(octets) + 1)
        self.sums = np.zeros(len(octets) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[octets] * powers[: len(octets)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all substrings of ``width`` bytes."""
        count = max(len(self.sums) - width, 0)
        return mix((self.sums[width:] - self.sums[:count]) * self.inverse[:count]) if count else np.empty(0, np.uint64)


def _blocks(text: bytes):
    """The text in pieces of at most a megabyte that end at white space; a longer piece is a single word."""
    start = 0
    while len(text) - start > _BLOCK:
        end = max(text.rfind(mark, start, start + _BLOCK) for mark in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
        if end <= start:
            space = _NEXT_SPACE.search(text, start + _BLOCK)
            end = space.start() if space else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def _long_word_hash(word: bytes) -> np.ndarray:
    """The hash that ``Substrings`` gives a whole word, in the memory of one block."""
    powers, total = _powers(_BLOCK)[0], 0
    for at in range(0, len(word), _BLOCK):
        octets = np.frombuffer(word, np.uint8, min(_BLOCK, len(word) - at), at)
        total += int((_BYTE_CODES[octets] * powers[: len(octets)]).sum()) * pow(_BASE, at, 1 << 64)
    return mix(np.array([total % (1 << 64)], np.uint64))


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, its last three bytes as a number), in text order. Words end at ASCII white space."""
    hashes, endings = [], []
    for block in _blocks(text):
        if len(block) > _BLOCK:
            word = block.strip()
            hashes.append(_long_word_hash(word))
            endings.append(np.array([int.from_bytes(word[-3:], "little")]))
            continue
        octets = np.frombuffer(block, np.uint8)
        space = np.concatenate(([True], WHITE_SPACE[octets], [True]))
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        hashes.append(Substrings(octets).hashes(starts, ends))
        padded = np.concatenate((np.zeros(2, np.int64), octets))
        last = padded[ends + 1]
        for back in (1, 2):
            last = last << 8 | np.where(ends - starts > back, padded[ends + 1 - back], 0)
        endings.append(last)
    return np.concatenate(hashes), np.concatenate(endings)
