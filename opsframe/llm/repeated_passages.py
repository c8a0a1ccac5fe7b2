"""Removal of byte passages that an earlier document already has.

A byte goes if a string of ``LENGTH`` bytes around it also starts in a document
with a smaller id.  Suffix order finds such strings, but most text is unique
and need not be sorted:

1. Exact copies of a text are settled by its hash.
2. Every window of ``LENGTH`` bytes names an anchor, its smallest hashed
   substring.  Equal windows name equal anchors, so only windows whose anchor
   occurs in several documents can repeat.
3. The text around a shared anchor is a snippet.  Blocks of documents send each
   of their snippets once, with its smallest and largest document, and keep
   where it stands.  Snippets meet by anchor; the suffixes of each batch
   are sorted in shards, whose Burrows-Wheeler transforms are merged.  Suffixes
   that share ``LENGTH`` bytes are one string, found in its smallest document.
   Around an anchor with more snippets than a batch holds, every window counts as
   a snippet of its own.  With more than a task holds, they even meet by their
   whole content, so that no task gets all of them.
4. The strings go back to the blocks, which turn them into byte ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.blocks import text_blocks
from opsframe.llm.bwt import shared_prefixes
from opsframe.llm.wordhash import rolling_bytes
from opsframe.operators.joins import sized_join
from opsframe.session import fresh_location, storage_root

LENGTH = 50
# Shorter anchors are more often shared by chance, the more so the more text there is; longer ones are more numerous.
ANCHOR = 24
# Anchors that one task compares, and snippet bytes whose suffixes are sorted together, about.  Sorting is
# fastest while a batch fits into a processor's cache.
ANCHORS_PER_PART = 2_000_000
BYTES_PER_PART = 250_000
# Snippet bytes that one task receives, about.
BYTES_PER_TASK = 16_000_000
_KEY = 5  # bytes of an anchor's hash that are kept
_PLACE = np.uint64((1 << 30) - 1)
_CROWDED = 1 << 31  # marks the number of an anchor with very many snippets
_LOWS, _HIGHS = "__removed_from", "__removed_to"
_RANGES = f"doc_id bigint, {_LOWS} array<bigint>, {_HIGHS} array<bigint>"
# What a block sends and gets back, each column an array of numbers as bytes.
_SENT = "block bigint, part int, number binary, key binary, earliest binary, latest binary, size binary, content binary"
_FOUND = "block bigint, number binary, low binary, high binary, least binary"
_KEPT = -1  # part of the rows that say where a block's snippets stand


def find_anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: text, first and last start in the text, anchor hash."""
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    buf = np.frombuffer(b"".join(texts), np.uint8)
    if len(buf) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = rolling_bytes(buf, ANCHOR)
    best = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    span, wanted = 1, LENGTH - ANCHOR + 1
    while span * 2 <= wanted:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    best = np.minimum(best[:len(best) - wanted + span], best[wanted - span:])
    text = np.repeat(np.arange(len(texts)), size)[:len(best)]
    begin = np.cumsum(size) - size
    start = np.flatnonzero(np.arange(len(best)) + LENGTH <= (begin + size)[text])
    best, text = best[start], text[start]
    opens = np.ones(len(start), bool)
    opens[1:] = (best[1:] != best[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(start))[:len(first)] - 1
    text = text[first]
    return text, start[first] - begin[text], start[last] - begin[text], hashes[(best[first] & _PLACE).astype(np.int64)] >> np.uint64(64 - 8 * _KEY)


def _pack(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY]).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // _KEY, 8), np.uint8)
    wide[:, :_KEY] = np.frombuffer(packed, np.uint8).reshape(-1, _KEY)
    return wide.view("<u8").reshape(-1)


def _bytes(column: pa.Array) -> list[bytes]:
    return [(value or "").encode("utf-8", "surrogatepass") for value in column.to_pylist()]


def _anchors(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text, _, _, key = find_anchors(_bytes(block.column("text")))
            number = np.arange(len(text)) - np.searchsorted(text, text)
            ids, part = block.column("doc_id"), (key % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            rows = []
            for p in np.flatnonzero(np.diff(bounds)):
                own = order[bounds[p]:bounds[p + 1]]
                docs, counts = np.unique(text[own], return_counts=True)
                rows.append((int(p), ids.take(pa.array(docs)).to_pylist(), counts.tolist(), _pack(key[own]), number[own].astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([ids[0].as_py()] * len(rows), pa.int64()), "part": pa.array([r[0] for r in rows], pa.int32()), "ids": pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                "counts": pa.array([r[2] for r in rows], pa.list_(pa.int32())), "keys": pa.array([r[3] for r in rows], pa.binary()), "numbers": pa.array([r[4] for r in rows], pa.binary())})
    return anchors


def _shared(crowd: int) -> Callable[[pa.Table], pa.Table]:
    """Numbers of the anchors that occur in several documents, a row for each block of text."""
    return lambda group: _shared_anchors(group, crowd)


def _shared_anchors(group: pa.Table, crowd: int) -> pa.Table:
    keys = np.concatenate([_unpack(packed) for packed in group.column("keys").to_pylist()])
    numbers = np.frombuffer(b"".join(group.column("numbers").to_pylist()), np.uint32)
    ids, counts = (group.column(name).combine_chunks().flatten().to_numpy() for name in ("ids", "counts"))
    known, place = np.unique(keys, return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), counts)
    # An anchor may occur often in one document: compare its first and last owner.
    first, last = np.full(len(known), len(ids)), np.full(len(known), -1)
    np.minimum.at(first, place, owner)
    np.maximum.at(last, place, owner)
    shared = (first != last)[place]
    left = np.bincount(owner[shared], minlength=len(ids))
    n_docs = np.array([len(x) for x in group.column("ids").to_pylist()])
    docs = np.concatenate([[0], np.cumsum(n_docs)])
    ends = np.concatenate([[0], np.cumsum(left)])[docs]
    crowded = (np.bincount(place, minlength=len(known)) > crowd)[place]
    packed = np.where(crowded, numbers | np.uint32(_CROWDED), numbers)[shared].tobytes()
    some = np.flatnonzero(np.diff(ends))
    return pa.table({
        "block": group.column("block").take(pa.array(some)),
        "ids": pa.array([ids[a:b] for a, b in zip(docs[some], docs[some + 1])], pa.list_(pa.int64())),
        "counts": pa.array([left[a:b] for a, b in zip(docs[some], docs[some + 1])], pa.list_(pa.int32())),
        "numbers": pa.array([packed[4 * ends[i]:4 * ends[i + 1]] for i in some], pa.binary())})


def _runs(lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of ranges as maximal runs; ranges that touch are one."""
    order = np.argsort(lows, kind="stable")
    lows, highs = lows[order], np.maximum.accumulate(highs[order])
    opens = np.flatnonzero(np.concatenate([[True], lows[1:] > highs[:-1]]))
    return lows[opens], highs[np.append(opens[1:], len(lows)) - 1]


def _join_numbers(block: pa.Table) -> pa.Table:
    """Runs of shared anchors for every document of a block."""
    ids = np.repeat(*(block.column(name).combine_chunks().flatten().to_numpy() for name in ("ids", "counts")))
    number = np.frombuffer(b"".join(block.column("numbers").to_pylist()), np.uint32).astype(np.int64)
    order = np.argsort(ids, kind="stable")
    docs, first = np.unique(ids[order], return_index=True)
    runs = [_runs(own, own + 1) for own in np.split(number[order], first[1:])]
    return pa.Table.from_batches([_ranges_batch(pa.array(docs), runs)])


def _ranges_batch(ids: pa.Array, runs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, *(pa.array([run[i] for run in runs], pa.list_(pa.int64())) for i in (0, 1))],
                                      ["doc_id", _LOWS, _HIGHS])


def _numbers(values: np.ndarray, kind: str) -> bytes:
    return values.astype(kind).tobytes()


def _read_numbers(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _snippets(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that sends the snippets of each block to their parts, and keeps where they stand."""
    def snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts, ids = _bytes(block.column("text")), block.column("doc_id").to_numpy()
            text, start, stop, key = _places(texts, block.column(_LOWS).to_pylist(), block.column(_HIGHS).to_pylist())
            known: dict[bytes, int] = {}
            # Equal snippets have equal anchors, so their bytes alone tell them apart.
            number = np.fromiter((known.setdefault(texts[t][a:b], len(known)) for t, a, b in zip(
                text.tolist(), start.tolist(), stop.tolist())), np.int64, len(text))
            pieces = list(known)
            earliest, latest = np.full(len(pieces), np.iinfo(np.int64).max), np.full(len(pieces), np.iinfo(np.int64).min)
            np.minimum.at(earliest, number, ids[text])
            np.maximum.at(latest, number, ids[text])
            keys, size = np.zeros(len(pieces), np.uint64), np.fromiter(map(len, pieces), np.int64, len(pieces))
            keys[number] = key
            part = (keys % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [(_KEPT, _numbers(number, "<u4"), b"", _numbers(ids[text], "<i8"), b"", _numbers(start, "<i8"), b"")]
            for p in np.flatnonzero(np.diff(bounds)):
                own = order[bounds[p]:bounds[p + 1]]
                content = pa.compress(b"".join(pieces[i] for i in own), codec="zstd", asbytes=True)
                rows.append((int(p), _numbers(own, "<u4"), _numbers(keys[own], "<u8"), _numbers(earliest[own], "<i8"),
                             _numbers(latest[own], "<i8"), _numbers(size[own], "<i8"), content))
            names = ["part", "number", "key", "earliest", "latest", "size", "content"]
            columns = [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))]
            yield pa.RecordBatch.from_arrays([pa.array([int(ids[0])] * len(rows), pa.int64()), *columns], ["block", *names])
    return snippets


def _places(texts: list[bytes], lows: list[list[int]], highs: list[list[int]]) -> tuple[np.ndarray, ...]:
    """Text, start, end and key of the snippets around the anchors that the ranges number."""
    text, first, last, key = find_anchors(texts)
    begin = np.searchsorted(text, np.arange(len(texts)))
    crowded, usual = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at, own_lows, own_highs in zip(begin, lows, highs):
        for low, high in zip(own_lows, own_highs):
            (crowded if low >= _CROWDED else usual).append(at + np.arange(low, high) % _CROWDED)
    use, many = np.concatenate(usual), np.concatenate(crowded)
    count = last[many] - first[many] + 1
    window = np.repeat(first[many] - np.cumsum(count) + count, count) + np.arange(count.sum())
    owner = np.repeat(text[many], count)
    # A window's key is a hash of all its bytes.
    whole = np.fromiter((xxhash.xxh64_intdigest(texts[t][a:a + LENGTH]) for t, a in zip(owner.tolist(), window.tolist())), np.uint64, len(owner))
    return (np.concatenate([text[use], owner]), np.concatenate([first[use], window]),
            np.concatenate([last[use] + LENGTH, window + LENGTH]), np.concatenate([key[use], whole]))


def _repeats(group: pa.Table) -> pa.Table:
    """Ranges of bytes in a snippet whose strings are in document ``least`` first."""
    snippets = group.column("snippet").to_pylist()
    earliest, latest = group.column("earliest").to_numpy(), group.column("latest").to_numpy()
    string, offset, same = shared_prefixes(snippets, LENGTH)
    least = np.full(int(same.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, same, earliest[string])
    size = np.fromiter(map(len, snippets), np.int64, len(snippets))
    place = np.full(int(size.sum()), -1)
    place[(np.cumsum(size) - size)[string] + offset] = np.arange(len(string))
    order = place[place >= 0]
    string, offset, least = string[order], offset[order], least[same[order]]
    return _join_windows(string, offset, least, latest)


def _join_windows(string: np.ndarray, offset: np.ndarray, least: np.ndarray, latest: np.ndarray) -> pa.Table:
    """Ranges of neighbouring windows that are in the same document first."""
    keep = least < latest[string]
    string, offset, least = string[keep], offset[keep], least[keep]
    opens = np.ones(len(string), bool)
    opens[1:] = (string[1:] != string[:-1]) | (offset[1:] != offset[:-1] + 1) | (least[1:] != least[:-1])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(string))[:len(first)] - 1
    return pa.table({"string": string[first], "low": offset[first], "high": offset[last] + LENGTH, "least": least[first]})


def _crowded_repeats(group: pa.Table, repeats: Callable[[pa.Table], pa.Table], batch_bytes: int) -> pa.Table:
    """``repeats`` for more snippets than a batch holds: their distinct windows are compared, batch by batch."""
    snippets, earliest, latest = group.column("snippet").to_pylist(), group.column("earliest").to_numpy(), group.column("latest").to_numpy()
    count = np.fromiter((len(s) - LENGTH + 1 for s in snippets), np.int64, len(snippets))
    string = np.repeat(np.arange(len(snippets)), count)
    known: dict[bytes, int] = {}
    window = np.fromiter((known.setdefault(s[i:i + LENGTH], len(known)) for s in snippets for i in range(len(s) - LENGTH + 1)), np.int64, len(string))
    first, last = np.full(len(known), np.iinfo(np.int64).max), np.full(len(known), np.iinfo(np.int64).min)
    np.minimum.at(first, window, earliest[string])
    np.maximum.at(last, window, latest[string])
    windows, least = pa.array(list(known), pa.binary()), np.full(len(known), np.iinfo(np.int64).max)
    step = max(1, batch_bytes // LENGTH)
    for at in range(0, len(known), step):
        found = repeats(pa.table({"snippet": windows.slice(at, step), "earliest": first[at:at + step], "latest": last[at:at + step]}))
        least[at + found.column("string").to_numpy()] = found.column("least").to_numpy()
    return _join_windows(string, np.arange(len(string)) - np.repeat(np.cumsum(count) - count, count), least[window], latest)


def _compare(repeats: Callable[[pa.Table], pa.Table], batch_bytes: int) -> Callable[[pa.Table], pa.Table]:
    """Task that compares the snippets of one part and answers the blocks that sent them."""
    def compare(group: pa.Table) -> pa.Table:
        number, key, earliest, latest, size = (_read_numbers(group.column(name), kind) for name, kind in (
            ("number", "<u4"), ("key", "<u8"), ("earliest", "<i8"), ("latest", "<i8"), ("size", "<i8")))
        counts = np.array([len(x) // 4 for x in group.column("number").to_pylist()])
        sums = np.add.reduceat(size, np.cumsum(counts) - counts)
        content = b"".join(pa.decompress(c, int(n), codec="zstd", asbytes=True) for c, n in zip(group.column("content").to_pylist(), sums))
        ends = np.cumsum(size)
        known: dict[bytes, int] = {}
        which = np.fromiter((known.setdefault(content[a:b], len(known)) for a, b in zip((ends - size).tolist(), ends.tolist())), np.int64, len(size))
        snippets = list(known)
        least, most, keys = np.full(len(snippets), np.iinfo(np.int64).max), np.full(len(snippets), np.iinfo(np.int64).min), np.zeros(len(snippets), np.uint64)
        np.minimum.at(least, which, earliest)
        np.maximum.at(most, which, latest)
        keys[which] = key
        order = np.argsort(keys, kind="stable")
        lengths = np.fromiter((len(snippets[i]) for i in order), np.int64, len(order))
        opens = np.append(True, keys[order][1:] != keys[order][:-1])
        # Snippets with the same key stay together.
        batch = (np.cumsum(lengths) - lengths)[opens][np.cumsum(opens) - 1] // batch_bytes
        found = []
        for own in np.split(order, np.flatnonzero(np.diff(batch)) + 1):
            rows = pa.table({"snippet": pa.array([snippets[i] for i in own], pa.binary()), "earliest": least[own], "latest": most[own]})
            crowded = rows.column("snippet").nbytes > 3 * batch_bytes
            runs = _crowded_repeats(rows, repeats, batch_bytes) if crowded else repeats(rows)
            found.append((own[runs.column("string").to_numpy()], *(runs.column(c).to_numpy() for c in ("low", "high", "least"))))
        string, low, high, least = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(string, kind="stable")
        begin, stop = (np.searchsorted(string[order], which, side) for side in ("left", "right"))
        sender = np.repeat(np.arange(len(which)), stop - begin)
        run = order[np.repeat(begin - np.cumsum(stop - begin) + stop - begin, stop - begin) + np.arange(len(sender))]
        use = least[run] < latest[sender]
        sender, run = sender[use], run[use]
        bounds = np.searchsorted(sender, np.concatenate([[0], np.cumsum(counts)]))
        some = np.flatnonzero(np.diff(bounds))
        columns = {"number": _numbers(number[sender], "<u4"), "low": _numbers(low[run], "<i8"), "high": _numbers(high[run], "<i8"), "least": _numbers(least[run], "<i8")}
        width = {"number": 4}
        return pa.table({"block": group.column("block").take(pa.array(some)), **{
            name: pa.array([data[width.get(name, 8) * bounds[i]:width.get(name, 8) * bounds[i + 1]] for i in some], pa.binary())
            for name, data in columns.items()}})
    return compare


def _block_ranges(places: pa.Table, found: pa.Table) -> pa.Table:
    """Byte ranges to remove from each document of a block."""
    number, low, high, least = (_read_numbers(found.column(name), kind) for name, kind in (
        ("number", "<u4"), ("low", "<i8"), ("high", "<i8"), ("least", "<i8")))
    order = np.argsort(number, kind="stable")
    own, docs, start = (_read_numbers(places.column(name), kind) for name, kind in (("number", "<u4"), ("earliest", "<i8"), ("size", "<i8")))
    begin, stop = (np.searchsorted(number[order], own, side) for side in ("left", "right"))
    place = np.repeat(np.arange(len(own)), stop - begin)
    run = order[np.repeat(begin - np.cumsum(stop - begin) + stop - begin, stop - begin) + np.arange(len(place))]
    use = least[run] < docs[place]
    place, run = place[use], run[use]
    order = np.argsort(docs[place], kind="stable")
    place, run = place[order], run[order]
    ids, first = np.unique(docs[place], return_index=True)
    lows, highs = (np.split(start[place] + x[run], first[1:]) for x in (low, high))
    runs = [_runs(a, b) for a, b in zip(lows, highs)] if len(ids) else []
    return pa.Table.from_batches([_ranges_batch(pa.array(ids, pa.int64()), runs)])


def _spans(block: pa.RecordBatch) -> Iterator[tuple[bytes, list[tuple[int, int]], bytes]]:
    """Text, removed runs and remaining bytes of every row."""
    for text, lows, highs in zip(_bytes(block.column("text")), block.column(_LOWS).to_pylist(), block.column(_HIGHS).to_pylist()):
        spans = list(zip(lows or (), highs or ()))
        ends = [0, *(end for _, end in spans)]
        yield text, spans, b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(text)]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        rows = list(_spans(block))
        yield pa.RecordBatch.from_arrays([
            block.column("doc_id"), pa.array([len(text) for text, _, _ in rows], pa.int64()),
            pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans, _ in rows],
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array([rest for _, _, rest in rows], pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def _cut_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        texts, own = [], []
        for old, (_, spans, rest) in zip(block.column("text").to_pylist(), _spans(block)):
            texts.append(rest.decode("utf-8", "ignore") if spans else old)
            own.append(not spans or bool(texts[-1].strip()))
        at = block.schema.get_field_index("text")
        yield block.set_column(at, "text", pa.array(texts, pa.string())).drop_columns([_LOWS, _HIGHS]).filter(pa.array(own, pa.bool_()))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges to remove, as maximal runs, for each document that has any."""
    spark = docs.sparkSession
    storage_root(spark)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(7), "text").alias("text_b"),
                        F.octet_length("text").cast("bigint").alias("size")).where(F.col("size") >= LENGTH)
    copies = keyed.groupBy("text_a", "text_b").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    marked = sized_join(keyed, copies, ["text_a", "text_b"], "left").withColumn(
        "copied", F.coalesce("first", "doc_id") < F.col("doc_id"))
    n_bytes = keyed.agg(F.sum("size")).first()[0] or 0
    parts = max(1, math.ceil(n_bytes / 13 / ANCHORS_PER_PART))
    distinct = marked.where(~F.col("copied")).select("doc_id", "text")
    crowd = BYTES_PER_TASK // (LENGTH + ANCHOR)
    shared = distinct.mapInArrow(_anchors(parts), "block bigint, part int, ids array<bigint>, counts array<int>, keys binary, numbers binary").groupBy(
        "part").applyInArrow(_shared(crowd), "block bigint, ids array<bigint>, counts array<int>, numbers binary").groupBy(
        "block").applyInArrow(_join_numbers, _RANGES)
    location = fresh_location(spark, "snippets")
    sized_join(distinct, shared, ["doc_id"], "inner").select("doc_id", "text", _LOWS, _HIGHS).mapInArrow(
        _snippets(max(1, math.ceil(n_bytes / BYTES_PER_TASK))), _SENT).write.option("compression", "zstd").parquet(location)
    sent = spark.read.schema(_SENT).parquet(location)
    found = sent.where(F.col("part") != _KEPT).groupBy("part").applyInArrow(_compare(_repeats, BYTES_PER_PART), _FOUND)
    ranges = sent.where(F.col("part") == _KEPT).select("block", "number", "earliest", "size").groupBy("block").cogroup(
        found.groupBy("block")).applyInArrow(_block_ranges, _RANGES)
    whole = marked.where("copied").select("doc_id", F.array(F.lit(0).cast("bigint")).alias(_LOWS), F.array("size").alias(_HIGHS))
    return ranges.unionByName(whole)


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remaining bytes of every document, and the byte ranges that were removed.

    ``docs`` needs a unique bigint ``doc_id`` and ``text``; other columns are
    ignored.  Texts are compared as UTF-8 bytes; a null text counts as empty.
    Returns ``doc_id``, ``n_bytes``, ``removed`` (ranges ``start`` to ``end``)
    and ``kept`` (binary).  Strings are judged on the input, never on what is left.
    """
    return sized_join(docs.select("doc_id", "text"), repeated_ranges(docs), ["doc_id"], "left").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all other columns stay.

    Characters of which only a part was repeated go too.  Documents of which
    nothing but white space is left are dropped, unless they were blank before.
    """
    return sized_join(docs, repeated_ranges(docs), ["doc_id"], "left").select(*docs.columns, _LOWS, _HIGHS).mapInArrow(
        _cut_text, docs.schema)


def digest_repeats(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the SHA-256 of what remains."""
    length = F.transform("removed", lambda r: r["end"] - r["start"])
    return cut_repeated_passages(docs).select(
        "doc_id", "n_bytes", F.aggregate(length, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
