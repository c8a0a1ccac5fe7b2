"""Grouping on text that ignores case and accents.

Spark can group on a collated column directly, but such a grouping is planned
as a sort-based aggregate over every input row.  ``group_ci`` instead
aggregates in two steps:

1. a hash aggregate on the raw spelling (map-side partial aggregation, one
   shuffle of partial rows, whole-stage code generation), then
2. a merge of those per-spelling rows on the collated key.

The second step only sees one row per distinct spelling and key combination,
so for the usual low-cardinality keys (services, systems, technicians) it is a
handful of rows, and a hot key (one unit holding a tenth of the log) is
collapsed by the partial aggregation before any shuffle.  Each output group
shows the binary-smallest spelling found in it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsframe.functions.text import ci

CI_PREFIX = "__ci_"


@dataclass(frozen=True)
class Agg:
    """A mergeable aggregate: ``rows``, ``count``, ``count_if``, ``sum``, ``min`` or ``max``."""

    kind: str
    expr: str | Column | None = None

    def partial(self) -> Column:
        e = F.col(self.expr) if isinstance(self.expr, str) else self.expr
        if self.kind == "rows":
            return F.count(F.lit(1))
        if self.kind == "count":
            return F.count(e)
        if self.kind == "count_if":
            return F.count_if(e)
        if self.kind == "sum":
            return F.sum(e)
        if self.kind == "min":
            return F.min(e)
        if self.kind == "max":
            return F.max(e)
        raise ValueError(f"unknown aggregate kind {self.kind!r}")

    def merge(self, c: str) -> Column:
        if self.kind in ("rows", "count", "count_if", "sum"):
            return F.sum(c)
        if self.kind == "min":
            return F.min(c)
        return F.max(c)


def rows() -> Agg:
    return Agg("rows")


def count(c: str | Column) -> Agg:
    return Agg("count", c)


def count_if(cond: Column) -> Agg:
    return Agg("count_if", cond)


def total(c: str | Column) -> Agg:
    return Agg("sum", c)


def smallest(c: str | Column) -> Agg:
    return Agg("min", c)


def largest(c: str | Column) -> Agg:
    return Agg("max", c)


def ci_key(name: str) -> str:
    """Name of the collated key column ``group_ci`` keeps for ``name``."""
    return CI_PREFIX + name


def group_ci(df: DataFrame, ci_keys: Sequence[str], aggs: Mapping[str, Agg],
             plain_keys: Sequence[str] = (), keep_ci_keys: bool = False,
             distinct_ci: Mapping[str, str] | None = None) -> DataFrame:
    """Group by ``ci_keys`` ignoring case and accents, and by ``plain_keys`` exactly.

    NULL forms a group of its own for every key.  Output columns: each text
    key (its smallest spelling in that group; with several keys, the same text can
    so appear in different spellings), each plain key, then ``aggs`` in order.  Computed plain keys are added as columns before grouping.
    ``distinct_ci`` maps output names to text columns whose distinct non-NULL
    values, ignoring case and accents, are counted per group; those columns
    join the first step's keys so every other aggregate still merges exactly.  With ``keep_ci_keys`` the collated keys stay as ``__ci_<name>``
    columns, for windows or joins that must follow the same grouping.
    """
    plain_names = list(plain_keys)
    distinct_ci = dict(distinct_ci or {})
    extra = [c for c in dict.fromkeys(distinct_ci.values()) if c not in ci_keys and c not in plain_names]
    partial_names = {name: f"__p_{i}" for i, name in enumerate(aggs)}
    raw_keys = [F.col(k) for k in (*ci_keys, *plain_names, *extra)]
    if aggs:
        step1 = df.groupBy(*raw_keys).agg(
            *[agg.partial().alias(partial_names[name]) for name, agg in aggs.items()])
    else:
        step1 = df.select(*raw_keys).distinct()
    step2 = step1.groupBy(*[ci(k).alias(ci_key(k)) for k in ci_keys],
                          *[F.col(n) for n in plain_names]).agg(
        *[F.min(k).alias(k) for k in ci_keys] or [F.count(F.lit(1)).alias("__groups")],
        *[agg.merge(partial_names[name]).alias(name) for name, agg in aggs.items()],
        *[F.count_distinct(ci(c)).alias(name) for name, c in distinct_ci.items()])
    out = [*ci_keys, *plain_names, *aggs, *distinct_ci]
    if keep_ci_keys:
        out += [ci_key(k) for k in ci_keys]
    return step2.select(*out)


def distinct_ci(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col``, spellings that differ only in case or accents once.

    NULL is kept as one value; each value shows its smallest spelling.
    """
    return group_ci(df.select(col), [col], {})


def count_distinct_ci(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact number of distinct non-NULL ``col`` values ignoring case and accents.

    Without ``by`` one row ``(n)``.  With ``by`` (grouped ignoring case and
    accents too) one row per group: ``(*by, n)``.  Raw pairs are reduced with
    a hash aggregate before the collated distinct count.
    """
    pairs = df.select(*by, col).where(F.col(col).isNotNull()).distinct()
    if not by:
        return pairs.agg(F.count_distinct(ci(col)).alias("n"))
    grouped = pairs.groupBy(*[ci(k).alias(ci_key(k)) for k in by]).agg(
        *[F.min(k).alias(k) for k in by], F.count_distinct(ci(col)).alias("n"))
    return grouped.select(*by, "n", *[ci_key(k) for k in by])

