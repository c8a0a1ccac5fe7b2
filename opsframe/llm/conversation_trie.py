"""Prefix tree of conversations: which openings they share, and what sharing saves.

A node is a sequence of turns that some conversation starts with.  Every turn
becomes a digest with the length of its text, so a conversation is one short
binary path, and a prefix of the conversation is a prefix of its path.  Paths
are range-partitioned, which gives every task one stretch of the tree however
common an opening or a whole conversation is.

A task cuts its stretch into shards of bounded size.  For each shard it numbers
the turns densely and packs their tree into a double array, whose ``BASE`` and
``CHECK`` lead from a node to its children and back.  Only nodes that the
neighbouring shards have too, the upper ones, leave their shard unfinished.
Every figure of a node is a sum or a minimum over shards, so a small grouping
finishes them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.operators.joins import sized_join
from opsframe.session import storage_root

# Bytes of one turn in a path: a 16-byte digest of role and text, then the text's length.
TURN_BYTES = 24
# Turns and conversations that one shard holds; a longer conversation is a shard of its own.
SHARD_TURNS = 1 << 18
# Bytes of conversation ids that travel in one row.
ID_BYTES = 4096
# From so many children on, a node's children go behind all others at once.
MANY_CHILDREN = 64
FREE = -1

PARTS = ("key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, place bigint, ends binary")
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
COLUMNS = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]


def gather_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of role and text in order.

    A null role or text becomes empty.  Turns without a number come first;
    turns of the same number follow their role, then their text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


class DoubleArray:
    """A tree over dense codes: the child of ``node`` by ``code`` is at ``BASE[node] + code``.

    It exists if ``CHECK`` at that place names ``node``.  The root is at 0.
    """

    def __init__(self, size: int):
        self.base = np.zeros(size + 1, np.int64)
        self.check = np.full(size + 1, FREE, np.int64)
        self.check[0] = 0
        self.lowest, self.top = 1, 1

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE, np.int64)])

    def _fit(self, codes: np.ndarray) -> int:
        """First place for the lowest code at which all ``codes`` fall on free places."""
        steps = codes - codes[0]
        start, look = (self.top, 1) if len(codes) > MANY_CHILDREN else (self.lowest, 256)
        while True:
            self._reach(start + look + int(steps[-1]) + 1)
            places = start + np.flatnonzero(self.check[start:start + look] == FREE)
            for step in steps[1:] if start < self.top else ():
                places = places[self.check[places + step] == FREE]
            if len(places):
                return int(places[0])
            start, look = start + look, 2 * look

    def _free(self, count: int) -> np.ndarray:
        self._reach(self.top + count + 1)
        places = self.lowest + np.flatnonzero(self.check[self.lowest:self.top + count] == FREE)
        return places[:count]

    def add(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Add all children of the ``parents`` at once; rows are sorted by parent, then by code."""
        if not len(parents):
            return
        starts = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        counts = np.diff(np.append(starts, len(parents)))
        for start, count in zip(starts[counts > 1], counts[counts > 1]):
            children, parent = codes[start:start + count], parents[start]
            self.base[parent] = self._fit(children) - children[0]
            self.check[self.base[parent] + children] = parent
            self.top = max(self.top, int(self.base[parent] + children[-1]) + 1)
        only = starts[counts == 1]
        places = self._free(len(only))
        self.base[parents[only]], self.check[places] = places - codes[only], parents[only]
        if len(places):
            self.top = max(self.top, int(places[-1]) + 1)
        self._reach(self.top + 1)
        self.lowest += int(np.argmax(self.check[self.lowest:self.top + 1] == FREE))

    def walk(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``codes``; -1 where there is none."""
        places = self.base[nodes] + codes
        inside = (places > 0) & (places < len(self.check))
        return np.where(inside & (self.check[np.where(inside, places, 0)] == nodes), places, -1)


def _shared_turns(a: bytes | None, b: bytes | None) -> int:
    """Turns that two paths have in common at their start; -1 without a neighbour."""
    if a is None or b is None:
        return -1
    size = min(len(a), len(b)) // TURN_BYTES * TURN_BYTES
    x, y = (np.frombuffer(p[:size], np.uint8).reshape(-1, TURN_BYTES) for p in (a, b))
    differs = (x != y).any(axis=1)
    return int(np.argmax(differs)) if differs.any() else len(x)


def _dense_codes(turns: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Number distinct turns by the depth at which they first occur, so that siblings lie close together."""
    order = np.lexsort((depth, turns["b"], turns["a"]))
    ranked = turns[order]
    first = np.ones(len(turns), bool)
    first[1:] = (ranked["a"][1:] != ranked["a"][:-1]) | (ranked["b"][1:] != ranked["b"][:-1])
    rank = np.empty(int(first.sum()), np.int64)
    rank[np.lexsort((order[first], depth[order[first]]))] = np.arange(len(rank))
    codes = np.empty(len(turns), np.int64)
    codes[order] = rank[np.cumsum(first) - 1]
    return codes


def _digests(path: bytes, depth: int) -> list[bytes]:
    """A key for each of the path's prefixes of 0 to ``depth`` turns."""
    state, keys = hashlib.blake2b(digest_size=16), []
    for at in range(depth + 1):
        keys.append(state.digest())
        state.update(path[at * TURN_BYTES:(at + 1) * TURN_BYTES])
    return keys


def shard_nodes(ids: np.ndarray, paths: pa.Array, before: int, after: int, place: int) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard, given its sorted conversations.

    ``before`` and ``after`` are the turns that its first and last conversation
    share with the neighbours outside.  Nodes up to there get a ``key``, and
    their figures are this shard's part.
    """
    paths = paths.cast(pa.large_binary())
    bounds = np.frombuffer(paths.buffers()[1], np.int64)[paths.offset:paths.offset + len(paths) + 1]
    data = paths.buffers()[2] or b""
    turns = np.frombuffer(data, np.dtype([("a", "u8"), ("b", "u8"), ("length", ">u8")]),
                          (bounds[-1] - bounds[0]) // TURN_BYTES, bounds[0])
    start, length = (bounds[:-1] - bounds[0]) // TURN_BYTES, np.diff(bounds) // TURN_BYTES
    depth_of = np.arange(len(turns)) - np.repeat(start, length)
    codes = _dense_codes(turns, depth_of)

    tree = DoubleArray(len(turns) + 1)
    at, levels, texts = np.zeros(len(ids), np.int64), [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    members = [np.arange(len(ids))]
    places = [at.copy()]
    while True:
        depth = len(levels) - 1
        going = members[-1][length[members[-1]] > depth]
        if not len(going):
            break
        parents, code = at[going], codes[start[going] + depth]
        new = np.ones(len(going), bool)
        new[1:] = (parents[1:] != parents[:-1]) | (code[1:] != code[:-1])
        fresh = np.flatnonzero(new)
        fresh = fresh[np.lexsort((code[fresh], parents[fresh]))]
        tree.add(parents[fresh], code[fresh])
        at[going] = tree.walk(parents, code)
        levels.append(at[going[fresh]].copy())
        texts.append(turns["length"][start[going[fresh]] + depth].astype(np.int64))
        members.append(going)
        places.append(at[going].copy())

    size = len(tree.check)
    convs, children, leaves, saved, ended, depths = (np.zeros(size, np.int64) for _ in range(6))
    smallest, first_end = np.full(size, np.iinfo(np.int64).max), np.full(size, len(ids))
    known, shared = np.zeros(size, bool), np.zeros(size, bool)
    for depth, (who, where) in enumerate(zip(members, places)):
        np.add.at(convs, where, 1)
        np.minimum.at(smallest, where, ids[who])
        ends = length[who] == depth
        np.add.at(ended, where[ends], 1)
        np.minimum.at(first_end, where[ends], who[ends])
        if depth <= before and who[0] == 0:
            known[where[0]] = shared[where[0]] = True
        if who[-1] == len(ids) - 1 and depth <= after:
            shared[where[-1]] = True
        depths[levels[depth]] = depth
    # From the bottom up; CHECK leads to the parent.
    for depth in range(len(levels) - 1, -1, -1):
        nodes = levels[depth]
        goes_on = np.zeros(len(nodes), bool)
        if depth <= after:
            goes_on = nodes == places[depth][-1] if members[depth][-1] == len(ids) - 1 else goes_on
        leaves[nodes] += (ended[nodes] == convs[nodes]) & ~goes_on
        saved[nodes] += (convs[nodes] - ~known[nodes]) * texts[depth]
        if depth:
            np.add.at(leaves, tree.check[nodes], leaves[nodes])
            np.add.at(saved, tree.check[nodes], saved[nodes])
            np.add.at(children, tree.check[nodes], (~known[nodes]).astype(np.int64))

    keys: dict[int, bytes] = {}
    for row, most in ((0, before), (len(ids) - 1, after)):
        path, node = paths[row].as_py(), 0
        for depth, key in enumerate(_digests(path, min(most, int(length[row])))):
            if depth:
                node = int(tree.walk(np.array([node]), codes[start[row] + depth - 1:][:1])[0])
            keys[node] = key
    yield from _rows(ids, np.concatenate(levels), tree.check, keys, shared, depths, smallest,
                     {"n_convs": convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved},
                     ended, first_end, place)


def _rows(ids, nodes, parents, keys, shared, depths, smallest, figures, ended, first_end, place) -> Iterator[pa.RecordBatch]:
    schema = [("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
              ("parent_conv_id", pa.int64()), *[(name, pa.int64()) for name in FIGURES], ("ends_sha256", pa.string()),
              ("place", pa.int64()), ("ends", pa.binary())]
    above = parents[nodes]
    no_parent = (nodes == 0) | shared[above]
    listed = [b",".join(b"%d" % i for i in ids[first_end[n]:first_end[n] + ended[n]]) if ended[n] else b"" for n in nodes]
    columns = {
        "key": [keys[n] if shared[n] else None for n in nodes.tolist()],
        "parent_key": [keys[p] if n and shared[p] else None for n, p in zip(nodes.tolist(), above.tolist())],
        "conv_id": smallest[nodes], "depth": depths[nodes],
        "parent_conv_id": pa.array(smallest[above], pa.int64(), mask=no_parent),
        **{name: values[nodes] for name, values in figures.items()},
        "ends_sha256": [None if shared[n] else hashlib.sha256(text).hexdigest() for n, text in zip(nodes, listed)],
        "place": pa.nulls(len(nodes), pa.int64()), "ends": pa.nulls(len(nodes), pa.binary())}
    table = pa.table([pa.array(columns[name], kind) for name, kind in schema], pa.schema(schema))
    yield from table.to_batches(max_chunksize=1 << 14)
    # Ids of conversations that end in a shared node; all shards' lists make up its digest.
    key, ends = [], []
    for node, text in zip(nodes.tolist(), listed):
        if shared[node]:
            pieces = [text[i:i + ID_BYTES] for i in range(0, len(text), ID_BYTES)]
            key += [keys[node]] * len(pieces)
            ends += [b"," + p if i == 0 else p for i, p in enumerate(pieces)]
    if key:
        rows = {"key": key, "place": np.arange(place, place + len(key)), "ends": ends}
        table = pa.table([pa.array(rows[name], kind) if name in rows else pa.nulls(len(key), kind)
                          for name, kind in schema], pa.schema(schema))
        yield from table.to_batches(max_chunksize=1 << 12)


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Cut sorted rows into tables of at most ``most`` turns and conversations together."""
    held, room = [], most
    for batch in batches:
        sizes = 1 + np.asarray(pc.binary_length(batch["path"])) // TURN_BYTES
        while batch.num_rows:
            fits = int(np.searchsorted(np.cumsum(sizes), room, side="right"))
            if not fits and held:
                yield pa.Table.from_batches(held)
                held, room = [], most
                continue
            fits = max(fits, 1)
            held.append(batch.slice(0, fits))
            room -= int(sizes[:fits].sum())
            batch, sizes = batch.slice(fits), sizes[fits:]
    if held:
        yield pa.Table.from_batches(held)


def _node_parts(edges: dict[int, tuple[int, int]], most: int):
    """Task that turns its sorted conversations into node rows, shard by shard."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, place, last = None, None, None
        for table in _shards(batches, most):
            if last is None:
                part = table["part"][0].as_py()
                before, place = edges[part][0], part << 40
            else:
                before = _shared_turns(last["path"][-1].as_py(), table["path"][0].as_py())
                yield from finish(last, opening, before, place)
                place += 1 << 22
            last, opening = table, before
        if last is not None:
            yield from finish(last, opening, edges[part][1], place)

    def finish(table: pa.Table, before: int, after: int, place: int) -> Iterator[pa.RecordBatch]:
        return shard_nodes(table["conv_id"].to_numpy(), table["path"].combine_chunks(), before, after, place)
    return task


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([r["part"] for r in rows], pa.int32()),
            "before": pa.array([_shared_turns(r["last_before"], r["first"]) for r in rows], pa.int32()),
            "after": pa.array([_shared_turns(r["last"], r["first_after"]) for r in rows], pa.int32())})


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's ids, fed piece by piece."""
    current, state = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if key != current:
                if current is not None:
                    done.append((current, state.hexdigest()))
                current, state, ends = key, hashlib.sha256(), ends[1:]
            state.update(ends)
        yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.binary()),
                                          "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if current is not None:
        yield pa.RecordBatch.from_pydict({"key": pa.array([current], pa.binary()), "ends_sha256": [state.hexdigest()]})


def prefix_tree(chats: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct opening of the conversations in ``chats``.

    ``chats`` needs ``conv_id``, once each, and ``turns``, an array of role and
    text (see ``gather_turns``); a null array has no turns and other columns
    are ignored.  Returns one row per node:

    * ``conv_id``, the smallest conversation that starts with it, ``depth``, its
      turns, and ``parent_conv_id``, the parent's ``conv_id``;
    * ``n_convs`` that start with it, ``n_children``, and ``n_leaves``, nodes
      without children in its subtree, itself included;
    * ``saved_tokens``, bytes of text that storing each turn of its subtree once
      saves;
    * ``ends_sha256``, digest of the comma-separated ids that end there.

    The root has depth 0 and a null parent.  Without conversations there is no row.
    """
    spark = chats.sparkSession
    storage_root(spark)

    def code(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        told_apart = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
        return F.concat(F.md5(told_apart.cast("binary")), F.lpad(F.hex(F.octet_length(text).cast("bigint")), 16, "0"))

    path = F.unhex(F.coalesce(F.array_join(F.transform("turns", code), ""), F.lit("")))
    sorted_paths = (chats.select(F.col("conv_id").cast("bigint"), path.alias("path"))
                    .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                    .withColumn("part", F.spark_partition_id()).checkpoint())
    # One row per partition, so this window is small.
    parts = Window.orderBy("part")
    edges = (sorted_paths.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .withColumn("last_before", F.lag("last").over(parts)).withColumn("first_after", F.lead("first").over(parts))
             .mapInArrow(_neighbours, "part int, before int, after int"))
    shared_turns = {r["part"]: (r["before"], r["after"]) for r in edges.collect()}
    nodes = sorted_paths.mapInArrow(_node_parts(shared_turns, shard_turns), PARTS).checkpoint()

    ends = (nodes.where("ends is not null").select("key", "place", "ends").repartition("key")
            .sortWithinPartitions("key", "place").mapInArrow(_digest_ends, "key binary, ends_sha256 string"))
    upper = nodes.where("key is not null and ends is null").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *[F.sum(name).alias(name) for name in FIGURES])
    upper = upper.join(ends, "key", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))).checkpoint()
    open_nodes = upper.drop("key").withColumn("parent_conv_id", F.lit(None).cast("bigint")).unionByName(
        nodes.where("key is null").drop("key", "place", "ends"))
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("upper_conv_id"))
    return sized_join(open_nodes, parents, ["parent_key"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id")).select(*COLUMNS)
