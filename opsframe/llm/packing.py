"""Packing documents into training sequences of a fixed length with next to no padding.

Every document becomes token ids and an end id, cut into pieces no longer than a
sequence.  Pieces are dealt into random groups of bounded size.  Each group is
packed on its own, first-fit decreasing: from the longest piece on, each goes
into the first sequence with room, which a tournament tree over the room left
finds in a few steps.

What that leaves open is closed by cutting: the emptiest sequences are taken
apart to fill the gaps of the others, and the group's last tokens go into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from opsframe.llm.blocks import text_blocks
from opsframe.llm.wordhash import hash_order, split_words

SEQUENCE_TOKENS = 2048
# Bytes of text and documents that make up a group, about.
GROUP_SIZE = 1 << 23
# Gaps below this many tokens are padded rather than filled with a scrap of text.
LEAST_PIECE = 32
# Bytes of text that are encoded at once, and words and ids that a worker remembers, about.
ENCODED_BYTES = 1 << 21
KNOWN_WORDS = 3 << 20
KNOWN_IDS = 1 << 24
AS_WRITTEN = bytes(range(256))
LEARNED_AT_ONCE = 1 << 14
# It holds white space, so no word contains it.
BETWEEN_WORDS = " | "

PIECE = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
PACKED = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class WordEncoder:
    """Token ids of texts, by a tokenizer none of whose tokens spans white space.

    So words can be encoded apart, and each distinct word only once.  Known words
    are kept as arrays, in the order of their hashes.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.add_special_tokens([AddedToken(BETWEEN_WORDS, normalized=False)])
        self.between = self.tokenizer.token_to_id(BETWEEN_WORDS)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, "<u4")

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words``, encoded as one text with a token of its own between them, and how many each has."""
        found, = self.tokenizer.encode_batch_fast([BETWEEN_WORDS.join(words)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        between = ids == self.between
        return ids[~between], np.diff(np.flatnonzero(between), prepend=-1, append=len(ids)) - 1

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of ``words``, whose ``hashes`` are in order and not known."""
        ids, sizes = map(np.concatenate, zip(*(self._encode_words(words[at:at + LEARNED_AT_ONCE])
                                               for at in range(0, len(words), LEARNED_AT_ONCE))))
        place, starts = np.searchsorted(self.hashes, hashes), len(self.ids) + np.cumsum(sizes) - sizes
        self.hashes, self.starts, self.sizes = (np.insert(old, place, new) for old, new in (
            (self.hashes, hashes), (self.starts, starts), (self.sizes, sizes)))
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text's ids end."""
        if len(self.hashes) > KNOWN_WORDS or len(self.ids) > KNOWN_IDS:
            self._forget()
        words = split_words(texts.to_pylist(), AS_WRITTEN)
        order = hash_order(words.hashes)
        ordered = words.hashes[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
        distinct, which = ordered[first], np.zeros(len(order), np.int64)
        new = np.flatnonzero(np.searchsorted(self.hashes, distinct, "right") == np.searchsorted(self.hashes, distinct))
        if len(new):
            one = order[first[new]]
            self._learn(distinct[new], [words.data[a:b].decode() for a, b in zip(words.starts[one].tolist(), words.ends[one].tolist())])
        which[order] = np.repeat(np.searchsorted(self.hashes, distinct), np.diff(first, append=len(order)))
        count = self.sizes[which]
        ends = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        source = np.repeat(self.starts[which] - ends[:-1], count) + np.arange(ends[-1])
        return self.ids[source], ends[words.first[1:]]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def _cut_documents(tokenizer: str, end_id: int, length: int):
    """Task that turns documents into pieces of at most ``length`` ids."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for block in text_blocks(batches, max_bytes=ENCODED_BYTES):
            ids, ends = encoder.encode(block["text"])
            rows, begin = [], 0
            for doc, end in zip(block["doc_id"].to_pylist(), ends.tolist()):
                own = np.append(ids[begin:end], np.uint32(end_id)).astype("<u4").tobytes()
                total, begin = len(own) // 4, end
                rows += [(doc, at, min(length, total - at), total, own[4 * at:4 * (at + length)])
                         for at in range(0, total, length)]
            for at in range(0, len(rows), 4096):
                columns = zip(*rows[at:at + 4096])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.binary()])],
                                                 ["doc_id", "start", "length", "doc_tokens", "ids"])
    return task


class RoomTree:
    """Tournament tree over the room left in each sequence; every winner is the larger of two."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(sequences - 1, 0).bit_length()
        self.room = [length] * (2 * self.leaves)

    def place(self, tokens: int) -> int:
        """Put ``tokens`` into the first sequence with room for them; return it."""
        room, at = self.room, 1
        while at < self.leaves:
            at *= 2
            if room[at] < tokens:
                at += 1
        room[at] -= tokens
        found = at - self.leaves
        while at > 1:
            at //= 2
            most = max(room[2 * at], room[2 * at + 1])
            if room[at] == most:
                break
            room[at] = most
        return found


def first_fit_decreasing(lengths: list[int], length: int) -> list[list[int]]:
    """Items of every sequence, longest first; each item is at most ``length``."""
    tree, sequences = RoomTree(len(lengths), length), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = tree.place(lengths[item])
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(item)
    return sequences


def pack(lengths: list[int], length: int, least_piece: int = LEAST_PIECE) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(item, start in the item, tokens)``.

    Each token of each item is in exactly one place.  A sequence is full but for
    fewer than ``least_piece`` tokens, or its length is a power of two.
    """
    packed = [[(i, 0, lengths[i]) for i in items] for items in first_fit_decreasing(lengths, length)]
    room = [length - sum(n for _, _, n in s) for s in packed]
    # The fullest first: gaps are filled from the front, out of sequences from the back.
    order = sorted((i for i in range(len(packed)) if room[i] >= least_piece), key=lambda i: room[i])
    done = [packed[i] for i in range(len(packed)) if room[i] < least_piece]
    front, back = 0, len(order) - 1
    while front < back:
        gap, target, source = room[order[front]], packed[order[front]], packed[order[back]]
        while gap and source:
            item, start, tokens = source.pop()
            moved = min(gap, tokens)
            target.append((item, start, moved))
            gap -= moved
            if moved < tokens:
                source.append((item, start + moved, tokens - moved))
        room[order[front]] = gap
        if not gap:
            done.append(target)
            front += 1
        if not source:
            back -= 1
    rest = packed[order[front]] if front == back else []
    left = sum(n for _, _, n in rest)
    while left:
        size, sequence = 1 << (left.bit_length() - 1), []
        left -= size
        while size:
            item, start, tokens = rest.pop()
            taken = min(size, tokens)
            sequence.append((item, start, taken))
            size -= taken
            if taken < tokens:
                rest.append((item, start + taken, tokens - taken))
        done.append(sequence)
    return done


def _pack_group(length: int, least_piece: int):
    def task(key: tuple, pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        docs, starts, sizes, totals = (pieces[c].to_numpy() for c in ("doc_id", "start", "length", "doc_tokens"))
        ids = pieces["ids"].to_pylist()
        placed, content = [], []
        for number, sequence in enumerate(pack(sizes.tolist(), length, least_piece)):
            offset = 0
            for item, start, tokens in sequence:
                placed.append((item, start, tokens, number, offset))
                content.append(ids[item] if tokens == sizes[item] else ids[item][4 * start:4 * (start + tokens)])
                offset += tokens
        item, start, tokens, number, offset = np.array(placed, np.int64).reshape(-1, 5).T
        return pa.table({"doc_id": docs[item], "start": starts[item] + start, "length": tokens, "doc_tokens": totals[item],
                         "sequence_id": (np.int64(key[0].as_py()) << 32) + number, "offset": offset,
                         "ids": pa.array(content, pa.binary())})
    return task


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = SEQUENCE_TOKENS,
                   group_size: int = GROUP_SIZE, least_piece: int = LEAST_PIECE) -> DataFrame:
    """Training sequences made of the texts in ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text is just its end id; a document given twice is packed twice.
    ``tokenizer`` is the content of a tokenizer file whose tokens never span
    white space.  Returns a row per piece: where it lies in its document
    (``start``, ``length``, of ``doc_tokens``) and in the mix (``sequence_id``,
    ``offset``), and its ``ids`` as little-endian 32-bit numbers.  Without
    documents there are no pieces.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    size = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1)).first()[0] or 0
    pieces = texts.mapInArrow(_cut_documents(tokenizer, end_id, length), PIECE)
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 + size // group_size))
    return pieces.groupBy(group.alias("group")).applyInArrow(_pack_group(length, least_piece), PACKED)
