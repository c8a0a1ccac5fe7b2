"""Table cleaning as pure DataFrame transforms.

In-place updates, deletes and column changes of a mutable table become
functions that return a new DataFrame; storing the result is a separate,
explicit write to a fresh location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsframe.functions.text import ci, contains_ci
from opsframe.operators.canonical import with_canonical
from opsframe.operators.joins import sized_join


def update_where(df: DataFrame, col: str, expr: Column, cond: Column) -> DataFrame:
    """Rewrite ``col`` where ``cond`` is true; false or NULL leaves the value."""
    return df.withColumn(col, F.when(cond, expr).otherwise(F.col(col)))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an explicit mapping; names not in ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns and k != v})


def add_column_after(df: DataFrame, name: str, expr: Column, after: str) -> DataFrame:
    """Insert the computed column ``name`` right after column ``after``."""
    cols = [c for c in df.columns if c != name]
    pos = cols.index(after) + 1
    return df.select(*[F.col(c) for c in cols[:pos]], expr.alias(name),
                     *[F.col(c) for c in cols[pos:]])


def recode_first_match(c: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Replace a text value by the label of the first rule whose fragment it contains.

    Fragments match ignoring case and accents.  Values matching no rule, and
    NULL, are returned unchanged.  A single CASE expression over the rules
    gives the same result as applying one update per rule in order, as long
    as no label matches a later rule with a different label.
    """
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for fragment, label in rules:
        cond = contains_ci(col, fragment)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return col if expr is None else expr.otherwise(col)


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], ci_keys: Sequence[str] = (),
                        count_name: str = "copies") -> DataFrame:
    """Keys occurring on more than one row, with their row count.

    Keys in ``ci_keys`` compare ignoring case and accents and show their
    smallest spelling; NULL parts group together as in a plain GROUP BY.
    Counts combine before the shuffle, so a key with a large share of the rows
    is not gathered into one task.
    """
    plain = [k for k in keys if k not in ci_keys]
    grouped = df.groupBy(*plain, *[ci(k).alias(f"__ci_{k}") for k in ci_keys]).agg(
        *[F.min(k).alias(k) for k in ci_keys], F.count(F.lit(1)).alias(count_name))
    return grouped.where(F.col(count_name) > 1).select(*keys, count_name)


def binary_keys(df: DataFrame, keys: Sequence[str],
                 ci_keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give every case/accent-insensitive key part a binary canonical column.

    Returns the frame and the key column names to compare with plain
    equality: the canonical column for each part in ``ci_keys``, the part
    itself otherwise.  NULL stays NULL.
    """
    out, names = df, []
    for k in keys:
        if k in ci_keys:
            out = with_canonical(out, k, f"__canon_{k}")
            names.append(f"__canon_{k}")
        else:
            names.append(k)
    return out, names


def purge_duplicate_keys(df: DataFrame, keys: Sequence[str], ci_keys: Sequence[str] = ()) -> DataFrame:
    """Drop every row of a key that occurs more than once, the first copy included.

    A key with a NULL part never matches another row, so such rows all stay.
    Keys are counted with a grouped count, which combines map-side before
    its shuffle, so a key holding a large share of the rows costs one partial
    count per task rather than one task holding all of its rows.  Rows of the
    repeated keys are then removed with an anti join whose key side is
    broadcast when its size is checked to be small.  Idempotent.
    """
    keyed, key_cols = binary_keys(df, keys, ci_keys)
    complete = keyed.where(~any_null(key_cols))
    repeated = (complete.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("__copies"))
                .where(F.col("__copies") > 1).select(*key_cols))
    return sized_join(keyed, repeated, key_cols, "left_anti").select(*df.columns)


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      ci_keys: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the smallest by the columns ``order``, then by the others, NULLs first.

    Rows with a NULL key part all stay.  The smallest row combines before the
    shuffle, so a key with a large share of the rows costs one row per task.
    """
    keyed, key_cols = binary_keys(df, keys, ci_keys)
    row = F.struct(*order, *[c for c in df.columns if c not in order])
    first = keyed.where(~any_null(key_cols)).groupBy(*key_cols).agg(F.min(row).alias("__row"))
    return keyed.where(any_null(key_cols)).select(*df.columns).unionByName(
        first.select("__row.*").select(*df.columns))
