"""Hard negatives: rows of another label that score nearly as high as a row of the same label.

All scores are exact inner products of whole numbers.  Several rows share one
multiplication: their components are shifted to be positive and laid side by
side in the fields of one wide number, as in Kronecker substitution.  Multiplying that
number by an anchor's component, and summing over components, leaves every row's
score in its own field.  Doubles hold whole numbers of up to 53 bits exactly, so
they carry the fields as long as these fit, and Python's numbers do beyond.

Anchors are taken in blocks of bounded size.  Each block meets all rows where
they lie, and a task keeps only the best few for every anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.session import fresh_location, storage_root

# Components of all anchors that one pass over the rows takes along.
BLOCK_COMPONENTS = 1 << 21
# Anchors and rows that are multiplied at once.
TILE_ANCHORS, TILE_ROWS = 512, 4096
EXACT_BITS = 53
WIDE_FIELDS = 8
NO_SCORE, NO_ID = np.iinfo(np.int64).min // 128, np.iinfo(np.int64).max

FOUND = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all ``anchors`` with all ``rows``, both matrices of whole numbers."""
    if not rows.size or not anchors.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    lowest = rows.min()
    # No field ever holds more than this, whatever its sign.
    most = int(np.abs(anchors).sum(axis=1).max()) * int(rows.max() - lowest)
    width = most.bit_length() + 1
    fields = EXACT_BITS // width
    if not fields:
        fields = WIDE_FIELDS
        whole = np.frompyfunc(int, 1, 1)
        anchors, rows, lowest = whole(anchors), whole(rows), int(lowest)
    count = -(-len(rows) // fields)
    shifted = np.zeros((count * fields, rows.shape[1]), rows.dtype)
    shifted[:len(rows)] = rows - lowest
    wide = sum(shifted[i * count:(i + 1) * count] * (1 << width * i) for i in range(fields))
    total = anchors @ wide.T + most * sum(1 << width * i for i in range(fields))
    if total.dtype != object:
        total = total.astype(np.int64)
    base = (anchors.sum(axis=1) * lowest - most)[:, None]
    scores = [((total >> width * i) & ((1 << width) - 1)) + base for i in range(fields)]
    return np.concatenate(scores, axis=1)[:, :len(rows)].astype(np.int64)


class Best:
    """The first few rows for each of many lines: highest score, then smallest id."""

    def __init__(self, lines: int, most: int):
        self.scores, self.ids = np.full((lines, most), NO_SCORE), np.full((lines, most), NO_ID)

    def offer(self, lines: slice, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Consider a matrix of ``scores`` of rows ``ids`` for ``lines``, where ``allowed``."""
        kept_scores, kept_ids = self.scores[lines], self.ids[lines]
        last, last_id = kept_scores[:, -1:], kept_ids[:, -1:]
        line, at = np.nonzero(allowed & ((scores > last) | ((scores == last) & (ids < last_id))))
        if not len(line):
            return
        count, most = kept_scores.shape
        line = np.concatenate([np.repeat(np.arange(count), most), line])
        score = np.concatenate([kept_scores.ravel(), scores[line[count * most:], at]])
        row = np.concatenate([kept_ids.ravel(), ids[at]])
        order = np.lexsort((row, -score, line))
        first = np.searchsorted(line[order], np.arange(count))
        chosen = order[first[:, None] + np.arange(most)]
        self.scores[lines], self.ids[lines] = score[chosen], row[chosen]


def _matrix(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """One row of ``floor(scale * x)`` per vector; missing components are 0."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * scale)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    line = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[line, at] = values
    return out


def _compare(vectors: np.ndarray, lists: int, most: int, scale: int, offer: Callable[..., None]):
    """Task that finds its partition's best rows for each of the ``lists`` of every anchor."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, seen = [Best(len(vectors), most) for _ in range(lists)], 0
        for batch in batches:
            ids, labels = (batch[c].to_numpy() for c in ("vec_id", "label"))
            rows, start = _matrix(batch["vector"], vectors.shape[1], scale), 0
            while start < len(rows):
                # The first rows set the mark, so that later ones seldom pass it.
                stop = start + min(max(64, 8 * seen), TILE_ROWS)
                for tile in range(0, len(vectors), TILE_ANCHORS):
                    part = slice(tile, tile + TILE_ANCHORS)
                    offer(best, part, packed_scores(vectors[part], rows[start:stop]), ids[start:stop], labels[start:stop])
                seen, start = seen + stop - start, stop
        for number, found in enumerate(best):
            line, place = np.nonzero(found.ids != NO_ID)
            for at in range(0, len(line), 1 << 16):
                these, those = line[at:at + (1 << 16)], place[at:at + (1 << 16)]
                yield pa.RecordBatch.from_pydict({
                    "line": pa.array(these * lists + number, pa.int64()), "vec_id": found.ids[these, those],
                    "score": found.scores[these, those]})
    return task


def _best(rows: DataFrame, vectors: np.ndarray, lists: int, most: int, scale: int, offer: Callable[..., None]) -> DataFrame:
    """The best rows of every list over all tasks, ranked: ``line``, ``vec_id``, ``score`` and ``rank``."""
    found = rows.mapInArrow(_compare(vectors, lists, most, scale, offer), "line bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("line").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def _mine_block(rows: DataFrame, anchors: pa.Table, width: int, positives: int, negatives: int, least_pct: int,
                scale: int) -> DataFrame:
    """Hard negatives of one block of anchors."""
    ids, labels = (anchors[c].to_numpy()[:, None] for c in ("vec_id", "label"))
    vectors = _matrix(anchors["vector"].combine_chunks(), width, scale)

    def same_label(best: list[Best], part: slice, scores: np.ndarray, row_ids: np.ndarray, row_labels: np.ndarray) -> None:
        best[0].offer(part, scores, row_ids, (labels[part] == row_labels) & (ids[part] != row_ids))

    # At most ``positives`` rows for each anchor of the block.
    near = _best(rows, vectors, 1, positives, scale, same_label).toArrow()
    line = near["line"].to_numpy() * positives + near["rank"].to_numpy() - 1
    highest = np.full(len(ids) * positives, NO_SCORE)
    highest[line] = near["score"].to_numpy()

    def other_label(best: list[Best], part: slice, scores: np.ndarray, row_ids: np.ndarray, row_labels: np.ndarray) -> None:
        differs = (labels[part] != row_labels) & (ids[part] != row_ids)
        for number, found in enumerate(best):
            high = highest.reshape(-1, positives)[part, number, None]
            found.offer(part, scores, row_ids, differs & (scores <= high) & (100 * scores >= least_pct * high))

    pairs = rows.sparkSession.createDataFrame(pa.table({
        "line": line, "anchor_id": ids[line // positives, 0], "positive_id": near["vec_id"], "positive_score": near["score"]}))
    return _best(rows, vectors, positives, negatives, scale, other_label).join(F.broadcast(pairs), "line").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_pct: int = 80,
                        scale: int = 256, block_components: int = BLOCK_COMPONENTS) -> DataFrame:
    """Hard negatives for every anchor and each of its nearest rows of the same label.

    ``rows`` needs ``vec_id``, ``label`` and ``embedding``, an array of numbers;
    other columns are ignored.  Rows with a null label, vector or component, or
    a component that is not finite, take no part.  Components become whole
    numbers, ``floor(scale * x)``; a shorter vector counts as filled up with 0.
    Scores must stay below 2**56.

    An anchor's positives are its ``positives`` best other rows of the same
    label.  For each, the ``negatives`` best rows of other labels follow that
    score at most as high as the positive and at least ``least_pct`` percent of
    it.  Ties go to the smaller ``vec_id``.  Rows with the anchor's own
    ``vec_id`` are never compared with it.  Pairs without negatives have no row.
    """
    spark = rows.sparkSession
    storage_root(spark)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), is_anchor.alias("is_anchor"),
        F.col("embedding").cast("array<double>").alias("vector"))
    everything = usable.drop("is_anchor")
    anchors = usable.where("is_anchor").drop("is_anchor").checkpoint()
    count = anchors.count()
    width = everything.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = -(-count * max(width, 1) // block_components)
    location = fresh_location(spark, "hard-negatives")
    spark.createDataFrame([], FOUND).write.parquet(location)
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        if block.num_rows:
            found = _mine_block(everything, block, width, positives, negatives, least_pct, scale)
            found.write.mode("append").parquet(location)
    return spark.read.schema(FOUND).parquet(location)
