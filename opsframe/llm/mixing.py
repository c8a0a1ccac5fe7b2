"""Mixing sources to target sizes with Pareto order sampling.

Every source gets a target number of words.  A document is expected to be used
``target / size of its source`` times, weighted if the caller says so.  The
whole part of that number is certain.  The remaining fraction is the chance of
one more copy: documents are ranked by their random odds over their inclusion
odds, and the first in that order get the copy while it fits the source's
target.  A document that is too long for the rest is passed over, and filling goes on
behind it.  The last place goes to the open document that fits the rest best.
So a mix has a fixed size, whatever the chances are.

The rank is never computed over a whole source.  Words are summed per source
and slice of the rank, which finds the one slice where the target is reached;
only the documents in that slice are put in order.  Documents without a chance
of one more copy are in no slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.operators.joins import sized_join
from opsframe.session import storage_root

WORD = r"[^\x20\x09-\x0D]+"
# Slices of the rank; a task orders about one in so many of a source's documents.
SLICES = 4096
# Share of its target by which a source may fall short before filling goes on behind a document that did not fit.
NEAR = 0.001


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size`` (words).

    Sources in code point order, null last, take ``weights`` in turn and share
    the sum of all sizes by them.  No target exceeds ``max_copies`` times its
    source; what is left over goes to the others by weight.  There is one row
    per source, so the windows here are small.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("most", F.lit(float(max_copies)) * F.col("source_size"))
    limits = limits.withColumn("level", F.col("most") / F.col("weight"))
    # From the source that fills up first: the level that the rest would share.
    filling = everything.orderBy("level", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(filling), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    shared = limits.withColumn("shared", left / open_weight)
    fits = F.when(F.col("shared") <= F.col("level") * (1 + 1e-12), F.struct("level", "shared"))
    found = shared.withColumn("found", F.min(fits).over(everything)["shared"])
    return found.select("source", "source_size", F.least("most", F.col("found") * F.col("weight")).alias("target"))


def _uniform(seed: int) -> Column:
    """A number in (0, 1) that depends on the document alone, so that reruns agree."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11).cast("double") + 0.5) / float(1 << 53)


def _with_slices(ranked: DataFrame, seed: int) -> DataFrame:
    """Add ``place``, the rank from 0 to 1, and its ``slice``, which is null without a chance."""
    odds = _uniform(seed) / (1 - _uniform(seed)) * (1 - F.col("chance")) / F.nullif("chance", F.lit(0.0))
    # The odds ratio from 0 to infinity, as a place from 0 to 1; no chance comes last.
    return ranked.withColumn("place", F.coalesce(odds / (1 + odds), F.lit(1.0))).withColumn("slice", F.when(
        F.col("chance") > 0, F.least(F.floor(F.col("place") * SLICES), F.lit(SLICES - 1)).cast("int")))


def _take_in_order(placed: DataFrame) -> DataFrame:
    """Set ``extra`` for each source's first documents by ``place``, as many as fit its ``room``."""
    slices = placed.groupBy("host", "slice").agg(F.sum("size").alias("words"), F.first("room").alias("room"))
    earlier = Window.partitionBy("host").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    filled = slices.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    edge = filled.where("before + words > room").groupBy("host").agg(F.min(F.struct("slice", "before")).alias("edge"))
    split = sized_join(placed, edge, ["host"], "left").withColumn("inside", F.coalesce(F.col("slice") == F.col("edge.slice"), F.lit(False)))
    order = Window.partitionBy("host").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    at_edge = split.where("inside").withColumn(
        "extra", (F.col("edge.before") + F.sum("size").over(order) <= F.col("room")).cast("int"))
    return at_edge.unionByName(split.where("not inside").withColumn(
        "extra", (F.col("edge").isNull() | (F.col("slice") < F.col("edge.slice"))).cast("int")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3,
                preference: str | None = None, seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored, except the positive column named by ``preference``, which makes a
    document proportionally likelier.  A null text has size 0.  Returns
    ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` for every
    input row.  Repeated ``doc_id`` values are drawn alike.
    """
    storage_root(docs.sparkSession)
    wish = F.col(preference).cast("double") if preference else F.lit(1.0)
    sized = docs.select("doc_id", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("null")).alias("host"), "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                        wish.alias("wish")).checkpoint()
    sources = sized.groupBy("host", "source").agg(F.sum("size").alias("source_size"),
                                                  F.sum(F.col("size") * F.col("wish")).alias("wished"))
    targets = source_targets(sources.select("source", "source_size"), weights, max_copies)
    targets = sources.select("host", "source", "wished").join(
        targets.withColumn("host", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("null"))).drop("source"), "host")
    expected = F.least(F.lit(float(max_copies)), F.coalesce(
        F.col("target") * F.col("wish") / F.nullif("wished", F.lit(0.0)), F.lit(0.0)))
    ranked = sized_join(sized, targets.drop("source"), ["host"], "inner").withColumn("expected", expected)
    ranked = ranked.withColumn("whole", F.floor(F.col("expected") + 1e-9)).withColumn(
        "chance", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0)))
    ranked = _with_slices(ranked, seed)
    drawn = ranked.select("host", "doc_id", "size", "source_size", "target", "place", "slice", "whole",
                          (F.col("chance") > 0).alias("open"), F.lit(0).alias("extra")).checkpoint()
    first = True
    while True:
        room = drawn.groupBy("host").agg(
            (F.first("target") - F.sum(F.col("size") * (F.col("whole") + F.col("extra")))).alias("room"))
        fits = F.col("open") & (F.col("extra") == 0) & (F.col("size") <= F.col("room")) & (
            F.lit(first) | (F.col("room") > F.col("target") * NEAR))
        placed = sized_join(drawn, room, ["host"], "inner").withColumn("fits", fits)
        if placed.where("fits").isEmpty():
            break
        drawn = placed.where("not fits").select(*drawn.columns).unionByName(
            _take_in_order(placed.where("fits")).select(*drawn.columns)).checkpoint()
        first = False
    rest = drawn.groupBy("host").agg((F.first("target") - F.sum(F.col("size") * (F.col("whole") + F.col("extra")))).alias("rest"))
    misfit = F.abs(F.col("size") - F.col("rest"))
    last = (sized_join(drawn.where("open and extra = 0 and size > 0"), rest, ["host"], "inner").where(misfit < F.abs("rest"))
            .groupBy("host").agg(F.min(F.struct(misfit.alias("misfit"), "place", "doc_id"))["doc_id"].alias("last")))
    copies = F.col("whole") + F.col("extra") + F.coalesce(
        (F.col("open") & (F.col("extra") == 0) & (F.col("doc_id") == F.col("last"))).cast("int"), F.lit(0))
    return sized_join(drawn, last, ["host"], "left").select(
        "doc_id", "size", "source_size", "target", F.least(copies, F.lit(max_copies)).cast("int").alias("copies"))


def draw_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, numbered in ``copy``."""
    copies = mix_sources(docs, weights, max_copies).where("copies > 0").select("doc_id", F.col("copies").alias("__copies"))
    return docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(
        *[c for c in docs.columns if c != "copy"], "copy")
