"""Near-duplicate documents: circulant MinHash, banding and exact confirmation.

1. Every text becomes a set of distinct word shingles.  One fixed permutation
   scatters the shingles; a second one, shifted by 1, 2, 3, ... places, gives
   all coordinates of the signature.  So two permutations replace hundreds.
2. Documents with the same shingle set are one class.  Classes that agree on
   all rows of a band are candidates; each is tied to the smallest class met
   in any band, never to every other one.  The components of these ties are groups
   that no true link can leave, but for the chance of a missed band.
3. Groups are cut into parts of bounded size.  Each pair of parts is one unit
   of work: it compares full shingle sets as bit sets and returns one link per
   class at most, enough to connect what belongs together.

The chance that a pair at the threshold shares no band is below ``MISS``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.blocks import text_blocks
from opsframe.llm.graph import connected_components
from opsframe.llm.wordhash import mix64, shingle_sets, split_words
from opsframe.operators.joins import sized_join
from opsframe.session import storage_root

MISS = 1e-7
BAND_ROWS = 4
# Classes of one group that a task holds at a time.
PART_SIZE = 1000
_FIRST = np.uint64(0x243F6A8885A308D3)


def band_count(threshold: float, rows: int = BAND_ROWS) -> int:
    """Bands needed so that a pair at ``threshold`` is missed with a chance below ``MISS``."""
    return max(1, math.ceil(math.log(MISS) / math.log1p(-min(threshold, 0.999) ** rows)))


def circulant_signatures(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates for each non-empty set, one row per set.

    The sets are ``shingles[bounds[i]:bounds[i + 1]]``.  Coordinate k is the
    smallest value of the second permutation at the scattered shingle plus k.
    """
    scattered = mix64(shingles ^ _FIRST)
    out = np.empty((len(bounds) - 1, size), np.uint64)
    for k in range(size):
        out[:, k] = np.minimum.reduceat(mix64(scattered + np.uint64(k)), bounds[:-1])
    return out


def _describe(shingle_size: int, bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets, bounds = shingle_sets(split_words(block.column("text").to_pylist()), shingle_size)
            counts = np.diff(bounds)
            full = np.flatnonzero(counts)
            total, keys = np.zeros((2, len(counts)), np.uint64), np.zeros((len(counts), bands), np.uint64)
            if len(full):
                starts = bounds[:-1][full]
                for row, seed in enumerate((1, 2)):
                    total[row, full] = np.add.reduceat(mix64(sets * np.uint64(2) + np.uint64(seed << 50)), starts)
                rows = circulant_signatures(sets, np.append(starts, len(sets)), bands * BAND_ROWS)
                band = np.zeros((len(full), bands), np.uint64)
                for r in range(BAND_ROWS):
                    band = mix64(band * np.uint64(3) + rows[:, r::BAND_ROWS])
                keys[full] = band
            offsets = np.zeros(len(counts) + 1, np.int32)
            np.cumsum((counts > 0) * bands, out=offsets[1:])
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(total[0].view(np.int64)),
                pa.array(total[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[full].reshape(-1).view(np.int64))),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return describe


def _sets(shingle_size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets, bounds = shingle_sets(split_words(block.column("text").to_pylist()), shingle_size)
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), block.column("component"), block.column("parts"),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.view(np.int64))),
            ], ["doc_id", "component", "parts", "shingles"])
    return sets_of


def link_forest(ids: np.ndarray, sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links ``(larger id, smaller id)`` that connect all sets similar enough to chain together.

    Pairs count as similar when 100 * intersection >= 100 * threshold * union,
    in whole numbers.  At most one link per set is returned.
    """
    percent = round(threshold * 100)
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets], np.int64)
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(codes, minlength=len(values)) > 1
    place = np.cumsum(shared) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)[shared[codes]]
    column = place[codes[shared[codes]]]
    bits = np.zeros((len(sets), (int(shared.sum()) + 63) // 64), np.uint64)
    np.bitwise_or.at(bits, (owner, column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))
    label = np.arange(len(sets))
    for i in range(1, len(sets)):
        # Earlier sets of fitting size; those already joined to i need no second look.
        other = np.flatnonzero((label[:i] != label[i]) & (100 * np.minimum(sizes[:i], sizes[i])
                                                          >= percent * np.maximum(sizes[:i], sizes[i])))
        if len(other):
            common = np.bitwise_count(bits[other] & bits[i]).sum(axis=1, dtype=np.int64)
            hits = other[100 * common >= percent * (sizes[other] + sizes[i] - common)]
            if len(hits):
                joined = np.unique(np.append(label[hits], label[i]))
                label[np.isin(label, joined)] = joined[0]
    return [(int(ids[i]), int(ids[label[i]])) for i in range(len(ids)) if label[i] != i]


def _confirm(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def confirm(group: pa.Table) -> pa.Table:
        shingles = group.column("shingles").combine_chunks()
        flat, offsets = shingles.values.to_numpy(), shingles.offsets.to_numpy()
        links = link_forest(group.column("doc_id").to_numpy(),
                            [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])], threshold)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})
    return confirm


def near_duplicate_groups(docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group every document with those it is linked to, directly or through others.

    ``docs`` needs a unique bigint ``doc_id`` and ``text``; other columns are
    ignored, whatever their names.  Two documents are linked when the Jaccard
    similarity of their distinct ``shingle_size``-word shingles reaches
    ``threshold`` (used to whole percents).  Returns, for every document,
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of its group)
    and ``kept`` (true for that smallest id).  Null, empty and blank texts have
    no shingles and stay alone.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    storage_root(spark)
    docs = docs.select("doc_id", "text")
    described = docs.mapInArrow(
        _describe(shingle_size, band_count(threshold)),
        "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>").checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    classes = described.where("n_shingles > 0").groupBy(*same).agg(
        F.min(F.struct("doc_id", "bands")).alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = classes.select(*same, "copies", "first.doc_id", "first.bands").checkpoint()
    keyed = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    centres = (keyed.groupBy("band", "key").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
               .where("centre < last").drop("last"))
    # Each class is tied to the smallest of its centres, and so are its other centres.  Members of a large group
    # share most centres, so this leaves little more than one tie for each.
    met = keyed.join(centres, ["band", "key"]).groupBy("doc_id").agg(F.collect_set("centre").alias("centres"))
    ties = met.select(F.explode(F.array_append("centres", F.col("doc_id"))).alias("doc_id"), F.array_min("centres").alias("centre")).where(
        "doc_id <> centre").distinct()
    groups = connected_components(ties, "doc_id", "centre").withColumnRenamed("id", "doc_id")
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / F.lit(PART_SIZE)).cast("int").alias("parts"))
    members = groups.join(sizes, "component")
    sets = sized_join(docs, members, ["doc_id"], "inner").select("doc_id", "text", "component", "parts").mapInArrow(
        _sets(shingle_size), "doc_id bigint, component bigint, parts int, shingles array<bigint>")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    # A member of part p works in every pair of parts {p, q}; a group of one part is one unit.
    paired = sets.withColumn("part", part).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    units = paired.where("parts = 1 or part <> with").select(
        "doc_id", "shingles", "component", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"))
    links = units.groupBy("component", "i", "j").applyInArrow(_confirm(threshold), "a bigint, b bigint")
    linked = connected_components(links).select(F.col("id").alias("first_id"), F.col("component").alias("linked_id"))
    grouped = classes.select(*same, F.col("doc_id").alias("first_id")).join(linked, "first_id", "left").select(
        *same, F.coalesce("linked_id", "first_id").alias("group_id"))
    out = described.select("doc_id", *same).join(grouped, same, "left")
    component = F.coalesce("group_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, with all its columns."""
    groups = near_duplicate_groups(docs, shingle_size, threshold)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
