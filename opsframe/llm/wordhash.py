"""Vectorised words and word shingles of many texts at once.

A block of texts is joined into one byte buffer and worked on with numpy, so
the cost of a word is a few array operations instead of Python objects.  A
word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased; this equals splitting the
decoded text at those six characters.  Words and shingles are represented by
64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# The same, with every ASCII character that is neither letter nor digit as a space.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix64(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest buffer seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every range ``values[starts[i]:ends[i]]``, the same wherever it stands."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts])


def rolling_bytes(buf: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of the ``size`` bytes from every position on."""
    up, down = _POWERS.upto(len(buf) + 1)
    sums = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum((buf.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix64((sums[size:] - sums[:-size]) * down[:len(buf) - size + 1])


def hash_order(hashes: np.ndarray) -> np.ndarray:
    """An order that sorts hashes.

    Plain numbers sort much faster than places do, so the lowest bits of a hash give way to its place.
    """
    bits = np.uint64(len(hashes).bit_length())
    keys = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    order = (keys & ((np.uint64(1) << bits) - np.uint64(1))).view(np.int64)
    ordered = hashes[order]
    return order if (ordered[1:] >= ordered[:-1]).all() else np.argsort(hashes)


@dataclass
class Words:
    """Words of a block of texts: hashes, byte positions, and text boundaries.

    ``first[i]:first[i + 1]`` are the words of text ``i`` in ``hashes``,
    ``starts`` and ``ends`` (positions in ``data``).
    """

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(texts: list[str | None], table: bytes = LOWER) -> Words:
    """Find and hash the words of every text, its bytes mapped by ``table``; a null text has none."""
    parts = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    data = (b" ".join(parts) + b" ").translate(table)
    buf = np.frombuffer(data, np.uint8)
    space = _IS_SPACE[buf]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    lengths = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    return Words(data, range_hashes(buf, starts, ends), starts, ends, first)


def rolling_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """48-bit hash of the shingle that starts at every word, and which of them are whole.

    In a text with fewer than ``size`` words, the first one starts a shingle
    of the whole word sequence.
    """
    h, counts = words.hashes, np.diff(words.first)
    rolled = np.zeros(len(h), np.uint64)
    for i in range(size):
        rolled *= _BASE
        rolled[:len(h) - i] += h[i:]
    whole = np.ones(len(h), bool)
    for i in range(1, size):
        tail = words.first[1:] - i
        whole[tail[tail >= words.first[:-1]]] = False
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = 0
        for x in h[words.first[i]:words.first[i + 1]].tolist():
            value = (value * int(_BASE) + x + 1) & 0xFFFFFFFFFFFFFFFF
        rolled[words.first[i]], whole[words.first[i]] = value, True
    return mix64(rolled) >> np.uint64(16), whole


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of every text, as sorted hashes and text boundaries.

    A text without words has none.  The number of the text goes above the 48
    bits of a hash, so one plain sort orders a whole block.
    """
    n_texts = len(words.first) - 1
    if n_texts > 1 << 16:
        raise ValueError("a block holds at most 65,536 texts")
    rolled, whole = rolling_shingles(words, size)
    text = np.repeat(np.arange(n_texts, dtype=np.uint64), np.diff(words.first))
    keys = np.sort((text[whole] << np.uint64(48)) | rolled[whole])
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    keys = keys[new]
    bounds = np.searchsorted(keys >> np.uint64(48), np.arange(n_texts + 1, dtype=np.uint64))
    return keys & np.uint64((1 << 48) - 1), bounds
