"""Log probability of documents under prediction by partial matching.

A text is coded as its words and one end mark.  The longest contexts are runs
of words that training has seen whole: such a run may be predicted at once, by
its frequency.  Otherwise the code pays for an escape, and the words follow byte
by byte, each with a closing space.  Where a run ends depends on its last two
words alone, so nothing has to be said about it.

A byte is predicted from up to ``ORDER`` bytes before it, over the space and into
the words before.  If the longest known context has never been followed by the
byte, the code pays for an escape and tries the next shorter context, leaving
out the bytes that the longer one has already ruled out.

1. Documents are stored in chunks, with a dictionary of their words and runs.
2. Word and run counts are taken over all training documents.
3. Every chunk counts its distinct contexts, each with the byte that follows.
   They are dealt out in parts and added up over all chunks.
4. The context trie is split by the last two bytes of a context.  Every piece,
   with the small table of one-byte contexts, settles its own probabilities.
5. The costs go back to the chunks that have the contexts, where they are added
   up over words and runs.
"""

from __future__ import annotations

import math
import secrets
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.blocks import text_blocks
from opsframe.llm.wordhash import Words, hash_order, mix64, range_hashes, split_words
from opsframe.session import storage_root
from opsframe.sources.tables import write_fresh

ORDER = 6
# Text that one chunk, with one dictionary, holds.
CHUNK_BYTES = 10 << 20
END = b"\n"
# Mean number of words in a run.  A run is kept in the dictionary as a space and its hash.
RUN_WORDS = 24
# Contexts whose costs are looked up at once, so that they stay in a processor's cache.
LOOKED_UP_AT_ONCE = 1 << 16
SORTED_AT_ONCE = 1 << 20
# Contexts that one task adds up, about, and groups that the endings of contexts are settled in.
CONTEXTS_PER_PART = 2_000_000
ENDINGS = 1021
# Bytes of words and runs whose counts one task adds up, about.
UNIT_BYTES_PER_PART = 8_000_000
_RUN = np.uint64(0x5851F42D4C957F2D)
_SPREAD = 0x9E3779B97F4A7C15


def word_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of words; a run never crosses texts."""
    last = np.zeros(len(hashes), bool)
    last[1:] = mix64(hashes[1:] + hashes[:-1] * np.uint64(3)) % np.uint64(RUN_WORDS) == 0
    last[first[:-1][first[:-1] < len(hashes)]] = False
    last[first[1:][first[1:] > first[:-1]] - 1] = True
    ends = np.flatnonzero(last) + 1
    return np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)], ends


def plain_text(words: Words) -> np.ndarray:
    """The bytes that are coded: every word with a closing space, and the end mark after every text."""
    buf = np.frombuffer(words.data, np.uint8).copy()
    buf[words.ends] = 32
    edge = np.zeros(len(buf) + 1, np.int8)
    edge[words.starts] += 1
    edge[words.ends + 1] -= 1
    size = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    return np.insert(buf[np.cumsum(edge[:-1], dtype=np.int8) > 0], size[words.first[1:]], END[0])


def _zip(content: bytes) -> bytes:
    return len(content).to_bytes(8, "little") + pa.compress(content, codec="zstd", asbytes=True)


def _unzip(packed: bytes) -> bytes:
    size = int.from_bytes(packed[:8], "little")
    return pa.decompress(packed[8:], size, codec="zstd", asbytes=True) if size else b""


def _squeeze(values: np.ndarray) -> bytes:
    """Compress numbers byte plane by byte plane, contexts by the steps between them."""
    if values.dtype == np.uint64:
        values = np.diff(values, prepend=np.uint64(0))
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _expand(packed: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    if not n:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(packed[8:], n * size, codec="zstd"), np.uint8).reshape(size, n)
    values = np.ascontiguousarray(planes.T).reshape(-1).view(kind)
    return np.cumsum(values, dtype=np.uint64) if values.dtype == np.uint64 else values


def _word_ends(text: np.ndarray) -> np.ndarray:
    """Places of the spaces and end marks that close words and texts."""
    return np.flatnonzero((text == 32) | (text == END[0]))


def _word_places(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of coded texts."""
    ends = _word_ends(text)
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)[:len(ends)]
    is_word = text[ends] == 32
    return starts[is_word], ends[is_word]


def _first_of_equal(ordered: np.ndarray) -> np.ndarray:
    """Places in sorted numbers at which a new one begins."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return np.flatnonzero(new)


def _pair_counts(text: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """How often each byte follows each other one in the texts learned from; 0 stands before a text's start."""
    pairs = text.astype(np.uint16)
    pairs[1:] |= np.where(text[:-1] == END[0], 0, text[:-1]).astype(np.uint16) << np.uint16(8)
    return np.bincount(pairs[learned], minlength=1 << 16)


class _Chunk:
    """Documents in terms of a dictionary of their own words and runs."""

    def __init__(self) -> None:
        self.n_bytes = 0
        self.ids, self.learn, self.texts = [], [], []
        self.pairs = np.zeros(1 << 16, np.int64)
        self.parts: dict[str, list] = {name: [] for name in ("words", "runs", "sizes", "run_sizes")}

    def add(self, block: pa.RecordBatch) -> None:
        found = split_words(block.column("text").to_pylist())
        learn = block.column("learn").to_numpy(zero_copy_only=False)
        starts, ends = word_runs(found.hashes, found.first)
        for name, value in (("words", found.hashes), ("runs", range_hashes(found.hashes, starts, ends) ^ _RUN),
                            ("sizes", np.diff(found.first)), ("run_sizes", ends - starts)):
            self.parts[name].append(value)
        text = plain_text(found)
        self.pairs += _pair_counts(text, _learned_bytes(text, learn))
        self.texts.append(text.tobytes())
        self.ids += block.column("doc_id").to_pylist()
        self.learn += learn.tolist()
        self.n_bytes += len(found.data)

    def _units(self, part: dict[str, np.ndarray]) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Distinct words and runs in the order of their hashes, with their sizes and training counts."""
        text, runs = np.frombuffer(b"".join(self.texts), np.uint8), part["runs"]
        spelled = np.full((len(runs), 9), 32, np.uint8)
        spelled[:, 1:] = runs.view(np.uint8).reshape(-1, 8)
        starts, ends = _word_places(text)
        sizes = np.concatenate([ends - starts, np.full(len(runs), 9)])
        starts = np.concatenate([starts, len(text) + 9 * np.arange(len(runs))])
        del ends
        trained = np.repeat(np.array(self.learn, bool), part["sizes"])
        trained = np.concatenate([trained, trained[np.cumsum(part["run_sizes"]) - part["run_sizes"]]])
        hashes = np.concatenate([part["words"], runs])
        order = hash_order(hashes)
        first = _first_of_equal(hashes[order])
        starts, sizes = starts[order[first]], sizes[order[first]]
        source = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        units = np.concatenate([text, spelled.reshape(-1)])[source].tobytes()
        return units, sizes, np.add.reduceat(trained[order].astype(np.int64), first)

    def row(self) -> pa.RecordBatch:
        part = {name: np.concatenate(arrays) for name, arrays in self.parts.items()}
        units, unit_sizes, trained = self._units(part)
        packed = {"sizes": part["sizes"], "run_sizes": part["run_sizes"], "unit_sizes": unit_sizes}
        return pa.RecordBatch.from_pydict({
            "chunk": pa.array([secrets.randbits(62)], pa.int64()), "n_bytes": pa.array([sum(map(len, self.texts))], pa.int64()),
            "pairs": pa.array([_squeeze(self.pairs)], pa.binary()), "units": pa.array([_zip(units)], pa.binary()),
            "trained": pa.array([_squeeze(trained)], pa.binary()), "ids": pa.array([self.ids], pa.list_(pa.int64())),
            "learn": pa.array([self.learn], pa.list_(pa.bool_())), "texts": pa.array([[_zip(text) for text in self.texts]], pa.list_(pa.binary())),
            **{name: pa.array([_squeeze(value.astype(np.int32))], pa.binary()) for name, value in packed.items()}})


def _unit_hashes(units: bytes, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words and runs of a dictionary; each ends where the next one begins."""
    content, starts = np.frombuffer(units, np.uint8), np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
    hashes = range_hashes(content, starts, ends)
    runs = np.flatnonzero(content[starts] == 32)
    hashes[runs] = content[starts[runs, None] + np.arange(1, 9)].view(np.uint64)[:, 0]
    return hashes


def _unit_numbers(texts: list[bytes], run_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the chunk's dictionary of all its words and runs, which are in the order of their hashes."""
    hashes = [np.zeros(0, np.uint64)]
    for text in texts:
        text = np.frombuffer(text, np.uint8)
        hashes.append(range_hashes(text, *_word_places(text)))
    words, run_ends = np.concatenate(hashes), np.cumsum(run_sizes, dtype=np.int64)
    runs = range_hashes(words, run_ends - run_sizes, run_ends) ^ _RUN
    hashes = np.concatenate([words, runs])
    order, place = hash_order(hashes), np.zeros(len(hashes), np.int32)
    first = _first_of_equal(hashes[order])
    place[order] = np.repeat(np.arange(len(first), dtype=np.int32), np.diff(first, append=len(hashes)))
    return place[:len(words)], place[len(words):]


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = _Chunk()
    for block in text_blocks(batches):
        chunk.add(block)
        if chunk.n_bytes >= CHUNK_BYTES:
            yield chunk.row()
            chunk = _Chunk()
    if chunk.ids:
        yield chunk.row()


def _deal_units(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words and runs of every chunk with their training counts, a row for each part of the hashes."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk, units, trained, sizes = (batch.column(name)[row].as_py() for name in ("chunk", "units", "trained", "unit_sizes"))
                units, trained, sizes = _unzip(units), _expand(trained, np.int64), _expand(sizes, np.int32)
                ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
                # Units are in the order of their hashes, so a part is a slice of them.
                part = (_unit_hashes(units, ends[1:]) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                bounds = np.searchsorted(part, np.arange(parts + 1))
                some = np.flatnonzero(np.diff(bounds))
                slices = [(int(bounds[p]), int(bounds[p + 1])) for p in some]
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([chunk] * len(some), pa.int64()), "part": pa.array(some, pa.int32()),
                    "place": pa.array([a for a, _ in slices], pa.int64()),
                    "units": pa.array([pa.compress(units[ends[a]:ends[b]], codec="zstd", asbytes=True) for a, b in slices], pa.binary()),
                    "sizes": pa.array([_squeeze(sizes[a:b]) for a, b in slices], pa.binary()),
                    "n": pa.array([_squeeze(trained[a:b]) for a, b in slices], pa.binary())})
    return deal


def _count_units(group: pa.Table) -> pa.Table:
    """Training counts over all chunks, sent back to each, and the totals of this part on its first row."""
    sizes = [_expand(packed, np.int32) for packed in group.column("sizes").to_pylist()]
    content = b"".join(pa.decompress(packed, int(own.sum()), codec="zstd", asbytes=True)
                       for packed, own in zip(group.column("units").to_pylist(), sizes))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes), dtype=np.int64)])
    units = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(content)]).dictionary_encode()
    which = units.indices.to_numpy(zero_copy_only=False)
    n = np.bincount(which, _joined(group.column("n"), np.int64), len(units.dictionary)).astype(np.int64)
    is_run = np.zeros(len(n), bool)
    is_run[which] = np.frombuffer(content, np.uint8)[offsets[:-1]] == 32
    totals = {"words": n[~is_run].sum(), "distinct": (n[~is_run] > 0).sum(), "runs": n[is_run].sum(), "distinct_runs": (n[is_run] > 0).sum()}
    return pa.table({
        "chunk": group.column("chunk"), "place": group.column("place"),
        "counts": pa.array([_squeeze(own) for own in np.split(n[which], np.cumsum([len(x) for x in sizes])[:-1])], pa.binary()),
        **{name: pa.array([int(total)] + [0] * (group.num_rows - 1), pa.int64()) for name, total in totals.items()}})


def byte_contexts(text: np.ndarray) -> np.ndarray:
    """Every byte of coded texts, packed with the ``ORDER`` bytes before it; 0 stands before a text's start."""
    packed, width = text.astype(np.uint64), 1
    while width <= ORDER:
        # Where the bytes of both overlap they are the same.
        back = min(width, ORDER + 1 - width)
        packed[back:] |= packed[:-back] << np.uint64(8 * back)
        width += back
    ends = np.flatnonzero(text == END[0])
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)[:len(ends)]
    for inside in range(ORDER):
        packed[(starts + inside)[starts + inside <= ends]] &= np.uint64((1 << 8 * (inside + 1)) - 1)
    return packed


def _learned_bytes(text: np.ndarray, learn: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(text == END[0])
    return np.repeat(learn, np.diff(ends, prepend=-1))


def _chunk_contexts(texts: list[bytes], run_sizes: np.ndarray) -> np.ndarray:
    """Contexts of all bytes of a chunk, then those of an end mark in place of each run's first byte."""
    n_bytes, at = sum(map(len, texts)), 0
    packed = np.zeros(n_bytes + len(run_sizes), np.uint64)
    for text in texts:
        packed[at:at + len(text)] = byte_contexts(np.frombuffer(text, np.uint8))
        at += len(text)
    words = _word_places(np.frombuffer(b"".join(texts), np.uint8))[0]
    opens = words[np.cumsum(run_sizes, dtype=np.int64) - run_sizes]
    packed[at:] = packed[opens] & ~np.uint64(255) | np.uint64(END[0])
    return packed


def _distinct(contexts: np.ndarray) -> np.ndarray:
    contexts = np.sort(contexts)
    return contexts[_first_of_equal(contexts)]


def _by_part(contexts: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts contexts into their parts, and where each part begins."""
    part = (mix64(contexts) % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.int64)
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


def _add_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for packed in batch.column("pairs").to_pylist():
            pairs += _expand(packed, np.int64)
    pair = np.flatnonzero(pairs)
    yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(pairs[pair])], ["pair", "n"])


def _counted_contexts(texts: list[bytes], learn: np.ndarray, run_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct contexts of a chunk in order, and their training counts."""
    # The lowest bit tells whether a context is learned from, so plain sorting is enough to count.
    keys = _chunk_contexts(texts, run_sizes)
    keys <<= np.uint64(1)
    learned = _learned_bytes(np.frombuffer(b"".join(texts), np.uint8), learn)
    keys[:len(learned)] |= learned
    keys.sort()
    learned = (keys.astype(np.uint8) & 1).astype(bool)
    keys >>= np.uint64(1)
    first = _first_of_equal(keys)
    return keys[first], np.add.reduceat(learned, first, dtype=np.int32)


def _deal_contexts(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Distinct contexts of every chunk with their training counts, a row for each part."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = {name: batch.column(name)[i].as_py() for name in ("chunk", "learn", "texts", "run_sizes")}
                contexts, n = _counted_contexts(list(map(_unzip, chunk["texts"])), np.array(chunk["learn"], bool),
                                                _expand(chunk["run_sizes"], np.int32))
                order, bounds = _by_part(contexts, parts)
                contexts, n = contexts[order], n[order]
                some = np.flatnonzero(np.diff(bounds))
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([chunk["chunk"]] * len(some), pa.int64()), "part": pa.array(some, pa.int32()),
                    "contexts": pa.array([_squeeze(contexts[bounds[p]:bounds[p + 1]]) for p in some], pa.binary()),
                    "n": pa.array([_squeeze(n[bounds[p]:bounds[p + 1]]) for p in some], pa.binary())})
    return deal


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_expand(packed, kind) for packed in column.to_pylist())])


def _add_counts(group: pa.Table) -> pa.Table:
    """Counts over all chunks, a row for each group of endings."""
    contexts, place = np.unique(_joined(group.column("contexts"), np.uint64), return_inverse=True)
    n = np.bincount(place, _joined(group.column("n"), np.int32), len(contexts)).astype(np.int64)
    ending = ((contexts >> np.uint64(8) & np.uint64(65535)) % np.uint64(ENDINGS)).astype(np.int32)
    order = np.argsort(ending, kind="stable")
    contexts, n, bounds = contexts[order], n[order], np.searchsorted(ending[order], np.arange(ENDINGS + 1))
    some = np.flatnonzero(np.diff(bounds))
    return pa.table({"part": pa.array([group.column("part")[0].as_py()] * len(some), pa.int32()), "ending": pa.array(some, pa.int32()),
                     "contexts": pa.array([_squeeze(contexts[bounds[e]:bounds[e + 1]]) for e in some], pa.binary()),
                     "n": pa.array([_squeeze(n[bounds[e]:bounds[e + 1]]) for e in some], pa.binary())})


def code_lengths(packed: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of every packed context.

    ``packed`` must hold all contexts, seen in training or not, that share
    their last two bytes with one of its members; ``n`` has their training
    counts and ``pairs[a, b]`` how often byte b followed a in all training texts.
    """
    result, open_ = np.zeros(len(packed)), np.ones(len(packed), bool)
    hidden = np.zeros(len(packed)), np.zeros(len(packed))  # count and number of bytes ruled out
    for order in range(ORDER, -1, -1):
        if order >= 2:
            mask = np.uint64((1 << 8 * (order + 1)) - 1)
            keys, place = np.unique(packed & mask, return_inverse=True)
            count = np.bincount(place, n, len(keys))
            contexts, context = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(context, count, len(contexts)), np.bincount(context, count > 0, len(contexts))
            own, context = count[place], context[place]
            total, kinds = total[context], kinds[context]
        else:
            table = pairs if order else pairs.sum(axis=0)[None]
            row = (packed >> np.uint64(8) & np.uint64(255)).astype(int) if order else np.zeros(len(packed), int)
            own = table[row, (packed & np.uint64(255)).astype(int)].astype(float)
            total, kinds = table.sum(axis=1)[row].astype(float), (table > 0).sum(axis=1)[row].astype(float)
        left, new = total - hidden[0], kinds - hidden[1]
        hit = open_ & (own > 0)
        result[hit] += np.log10((own[hit] - 0.5) / left[hit])
        open_ &= ~hit
        escape = open_ & (left > 0)
        result[escape] += np.log10(new[escape] / (2 * left[escape]))
        if order:
            # What this context has seen is ruled out one order below: add up its counts there.
            if order > 2:
                lower, at = np.unique(packed & np.uint64((1 << 8 * order) - 1), return_inverse=True)
                below = np.bincount(at, n, len(lower))[at]
            elif order == 2:
                below = pairs[(packed >> np.uint64(8) & np.uint64(255)).astype(int), (packed & np.uint64(255)).astype(int)]
            if order >= 2:
                one = np.unique(place, return_index=True)[1]
                seen = one[own[one] > 0]
                hidden = np.bincount(context[seen], below[seen], len(contexts))[context], kinds
            else:
                hidden = ((pairs > 0) @ pairs.sum(axis=0))[row].astype(float), kinds
    unseen = 256 - (pairs.sum(axis=0) > 0).sum()
    result[open_] -= np.log10(max(1, unseen))
    return result


def _settle(pairs: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    def settle(group: pa.Table) -> pa.Table:
        cost = code_lengths(_joined(group.column("contexts"), np.uint64), _joined(group.column("n"), np.int64), pairs)
        ends = np.cumsum([int.from_bytes(x[:8], "little") for x in group.column("contexts").to_pylist()])
        return pa.table({"part": group.column("part"), "contexts": group.column("contexts"),
                         "costs": pa.array([_squeeze(x) for x in np.split(cost.astype(np.float32), ends[:-1])], pa.binary())})
    return settle


def _send_back(dealt: pa.Table, settled: pa.Table) -> pa.Table:
    """Costs of the contexts that every chunk has in this part, in the chunk's own order."""
    known, cost = _joined(settled.column("contexts"), np.uint64), _joined(settled.column("costs"), np.float32)
    order = np.argsort(known)
    known, cost = known[order], cost[order]
    return pa.table({"chunk": dealt.column("chunk"), "part": dealt.column("part"), "costs": pa.array(
        [_squeeze(cost[np.searchsorted(known, _expand(own, np.uint64))]) for own in dealt.column("contexts").to_pylist()], pa.binary())})


def context_costs(chunks: DataFrame) -> tuple[DataFrame, int]:
    """log10 probabilities (``costs``) of the distinct contexts of every ``chunk`` and ``part``, and the number of parts."""
    pairs = np.zeros(1 << 16, np.int64)
    texts = chunks.select("chunk", "learn", "texts", "run_sizes")
    for row in chunks.select("pairs").mapInArrow(_add_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[row.pair] = row.n  # 65,536 rows at most
    n_bytes = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    # A chunk has about one distinct context for ten bytes.
    parts = max(1, math.ceil(n_bytes / 10 / CONTEXTS_PER_PART))
    dealt = texts.mapInArrow(_deal_contexts(parts), "chunk bigint, part int, contexts binary, n binary")
    settled = dealt.groupBy("part").applyInArrow(_add_counts, "part int, ending int, contexts binary, n binary").groupBy(
        "ending").applyInArrow(_settle(pairs.reshape(256, 256)), "part int, contexts binary, costs binary")
    return dealt.groupBy("part").cogroup(settled.groupBy("part")).applyInArrow(_send_back, "chunk bigint, part int, costs binary"), parts


class _Costs:
    """Looks up the costs of known contexts in hash tables; those that differ but share a slot go to the next table."""

    def __init__(self, contexts: np.ndarray, costs: np.ndarray):
        self._tables = []
        while len(contexts):
            bits = len(contexts).bit_length() + 1
            factor, shift = np.uint64(pow(_SPREAD, len(self._tables) + 1, 1 << 64)), np.uint64(64 - bits)
            slot, table = (contexts * factor >> shift).view(np.int64), np.zeros(1 << bits, np.float32)
            table[slot] = costs
            table[slot[table[slot] != costs]] = np.nan
            self._tables.append((factor, shift, table))
            shared = np.isnan(table[slot])
            contexts, costs = contexts[shared], costs[shared]

    def of(self, packed: np.ndarray) -> np.ndarray:
        cost, left = np.full(len(packed), np.nan, np.float32), np.arange(len(packed))
        for factor, shift, table in self._tables:
            found = table[(packed * factor >> shift).view(np.int64)]
            cost[left] = found
            shared = np.flatnonzero(np.isnan(found))
            left, packed = left[shared], packed[shared]
        return cost


def _token_costs(texts: list[bytes], run_sizes: np.ndarray, dealt: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost of every word with its closing space, of every end mark, and of an end where each run opens.

    ``dealt`` has the costs of the chunk's distinct contexts, in the order in which they were dealt.
    """
    packed = _chunk_contexts(texts, run_sizes)
    # Slice by slice, so that memory stays near that of the distinct contexts.
    contexts = _distinct(np.concatenate([_distinct(packed[at:at + SORTED_AT_ONCE]) for at in range(0, len(packed), SORTED_AT_ONCE)]))
    costs = _Costs(contexts[_by_part(contexts, parts)[0]], dealt)
    # Costs take the place of their contexts in memory.
    cost = packed.view(np.float64)
    for at in range(0, len(packed), LOOKED_UP_AT_ONCE):
        cost[at:at + LOOKED_UP_AT_ONCE] = costs.of(packed[at:at + LOOKED_UP_AT_ONCE])
    text = np.frombuffer(b"".join(texts), np.uint8)
    ends = _word_ends(text)
    token = np.add.reduceat(cost[:len(text)], np.concatenate([[0], ends[:-1] + 1]))
    is_mark = text[ends] == END[0]
    return token[~is_mark], token[is_mark], cost[len(text):].copy()


def _score(totals: dict[str, float], parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def base(count: np.ndarray | float) -> np.ndarray:
        return np.log10((np.asarray(count) + 0.5) / (totals["n"] + 0.5 * (totals["distinct"] + 1)))

    def score(chunk: pa.Table, back: pa.Table) -> pa.Table:
        counted, settled = back.filter(pc.is_valid(back.column("place"))), back.filter(pc.is_valid(back.column("costs"))).sort_by("part")
        row = {name: chunk.column(name)[0].as_py() for name in ("ids", "learn", "texts", "sizes", "run_sizes")}
        ids, learn, texts = row["ids"], row["learn"], list(map(_unzip, row["texts"]))
        sizes, run_sizes = (_expand(row[name], np.int32) for name in ("sizes", "run_sizes"))
        word_cost, end_cost, instead = _token_costs(texts, run_sizes, _joined(settled.column("costs"), np.float32), parts)
        codes, runs = _unit_numbers(texts, run_sizes)
        n_units = 1 + max(codes.max(initial=-1), runs.max(initial=-1))
        # Words and runs that training has not seen stay at 0.
        count = np.zeros(n_units, np.int64)
        for place, packed in zip(counted.column("place").to_pylist(), counted.column("counts").to_pylist()):
            own = _expand(packed, np.int64)
            count[place:place + len(own)] = own
        doc, n_docs = np.repeat(np.arange(len(sizes)), sizes), len(sizes)
        run_start = np.cumsum(run_sizes) - run_sizes
        spelled = np.add.reduceat(word_cost, run_start) if len(runs) else np.zeros(0)
        # A run is either known as a whole or spelled out after an escape.
        n_runs = max(1.0, totals["runs"])
        escape = totals["distinct_runs"] / (2 * n_runs) if totals["runs"] else 1.0
        known = np.maximum(count[runs] - 0.5, 0) / n_runs * np.maximum(1 - 10 ** instead, 0)
        with np.errstate(divide="ignore"):
            run_cost = np.logaddexp2(np.log2(known), np.log2(escape) + spelled * np.log2(10)) * np.log10(2)
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "held_out": pa.array([not x for x in learn]),
            "n_tokens": sizes.astype(np.int64) + 1,
            "n_known": np.bincount(doc, count[codes] > 0, n_docs).astype(np.int64) + int(totals["ends"] > 0),
            "train_tokens": np.full(n_docs, totals["n"], np.int64),
            "base_score": np.bincount(doc, base(count)[codes], n_docs) + base(totals["ends"]),
            "score": np.bincount(doc[run_start], run_cost, n_docs) + end_cost})
    return score


def score_documents(docs: DataFrame, learn_from: str) -> DataFrame:
    """Score every document with a model learned from those for which the SQL condition ``learn_from`` holds.

    ``docs`` needs a bigint ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``held_out`` (not learned from), ``n_tokens`` (words
    and the end mark), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word frequencies) and
    ``score`` (by prediction by partial matching).  A null or empty text is
    just its end mark.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    storage_root(spark)
    marked = docs.select("doc_id", "text", F.coalesce(F.expr(learn_from), F.lit(False)).alias("learn"))
    payload = ["ids", "learn", "texts", "sizes", "run_sizes"]
    stored = write_fresh(marked.mapInArrow(
        _encode, "chunk bigint, n_bytes bigint, pairs binary, units binary, trained binary, ids array<bigint>, learn array<boolean>, texts array<binary>, "
                 "sizes binary, run_sizes binary, unit_sizes binary"), spark, "encoded-text")
    chunks = spark.read.parquet(stored)
    ends = chunks.select(F.sum(F.size(F.filter("learn", lambda x: x)))).first()[0] or 0
    # Words and runs take about a quarter of the text.
    n_bytes = (chunks.agg(F.sum("n_bytes")).first()[0] or 0) // 4
    counted = spark.read.parquet(write_fresh(chunks.select("chunk", "units", "trained", "unit_sizes").mapInArrow(
        _deal_units(1 + n_bytes // UNIT_BYTES_PER_PART), "chunk bigint, part int, place bigint, units binary, sizes binary, n binary").groupBy(
        "part").applyInArrow(_count_units, "chunk bigint, place bigint, counts binary, words bigint, distinct bigint, runs bigint, distinct_runs bigint"),
        spark, "unit-counts"))
    found = counted.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("words", "distinct", "runs", "distinct_runs")]).first()
    totals = {"ends": ends, "n": found.words + ends, "distinct": found.distinct + (ends > 0), "runs": found.runs, "distinct_runs": found.distinct_runs}
    costs, parts = context_costs(chunks)
    back = counted.select("chunk", "place", "counts").unionByName(costs, allowMissingColumns=True)
    return spark.read.parquet(stored).select("chunk", *payload).groupBy("chunk").cogroup(back.groupBy("chunk")).applyInArrow(
        _score(totals, parts), "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                        "base_score double, score double")
