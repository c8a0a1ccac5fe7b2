"""Canonical spellings: map every raw spelling to its group's smallest one.

Windows and joins over a collated key sort and hash with ICU collation keys,
which is slow on wide, large inputs.  When such a key has few distinct
spellings (equipment units, vehicle systems, services) it is cheaper to build
the small table ``spelling -> canonical spelling`` once, attach it with a
broadcast hash join and then partition on the plain binary canonical column.

The broadcast happens only after the mapping's row count has been checked
against ``max_broadcast_rows``; beyond it the mapping is joined with an
ordinary shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions.text import ci
from opsframe.operators.joins import MAX_BROADCAST_ROWS, sized_join


def spelling_map(df: DataFrame, col: str, out: str) -> DataFrame:
    """Distinct non-NULL spellings of ``col`` with their canonical spelling ``out``."""
    spellings = df.select(col).where(F.col(col).isNotNull()).distinct()
    return spellings.withColumn(out, F.min(col).over(Window.partitionBy(ci(col))))


def with_canonical(df: DataFrame, col: str, out: str,
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``out``: the smallest spelling of ``col``'s case/accent-insensitive group.

    NULL stays NULL.  The mapping is stored under the session's storage root,
    so its row count is known before choosing the join strategy and the main
    query does not recompute it.
    """
    joined = sized_join(df, spelling_map(df, col, out), [col], "left", max_broadcast_rows)
    return joined.select(*df.columns, out)

