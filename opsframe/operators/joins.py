"""Joins against a side whose size is proven before the join strategy is chosen.

The small side is written once as Parquet under the session's shared storage
root and counted from the file footers.  Only when its row count is at most
``max_broadcast_rows`` and its files hold at most ``MAX_BROADCAST_BYTES`` is it
broadcast, so the large side is joined where it
lies, without a shuffle; beyond the bound the join is an ordinary shuffle
join, which adaptive execution splits when one key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.sources.tables import write_fresh

# Upper bound on rows of a join side that may be broadcast to every executor
# (short key tuples: a few tens of megabytes).
MAX_BROADCAST_ROWS = 500_000
# Upper bound on the stored size of such a side; long values reach it first.
MAX_BROADCAST_BYTES = 32 << 20


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Size of all files under ``location``, asked from the file system that holds them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getContentSummary(path).getLength()


def sized_join(large: DataFrame, small: DataFrame, on: Sequence[str], how: str,
               max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``large.join(small, on, how)``, broadcasting ``small`` only when its size is checked."""
    spark = small.sparkSession
    location = write_fresh(small, spark, "join-side")
    stored = spark.read.schema(small.schema).parquet(location)
    fits = stored_bytes(spark, location) <= MAX_BROADCAST_BYTES and stored.count() <= max_broadcast_rows
    side = F.broadcast(stored) if fits else stored.hint("merge")
    return large.join(side, on=list(on), how=how)
