"""Connected components of a link table, entirely as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.session import storage_root


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Smallest id reachable from every linked id: ``(id, component)``.

    Ids that occur in no link are absent.  Every round takes the smallest
    label among an id's neighbours and then follows labels one step further,
    so chains shorten geometrically.  Minimums combine before each shuffle,
    so an id with very many links costs one partial row per task.  Each
    round's labels go to the checkpoint folder: lineage stays short and a lost
    executor costs no earlier round.
    """
    storage_root(links.sparkSession)
    both = (links.select(F.col(left).alias("id"), F.col(right).alias("other"))
            .unionByName(links.select(F.col(right).alias("id"), F.col(left).alias("other")))
            .where("id <> other").distinct().checkpoint())
    labels = both.groupBy("id").agg(F.min("other").alias("other")).select(
        "id", F.least("id", "other").alias("component")).checkpoint()
    while True:
        seen = both.join(labels.select(F.col("id").alias("other"), "component"), "other")
        near = (seen.select("id", "component").unionByName(labels)
                .groupBy("id").agg(F.min("component").alias("component")))
        ahead = near.select(F.col("id").alias("component"), F.col("component").alias("next"))
        moved = (near.join(ahead, "component", "left")
                 .select("id", F.least("component", "next").alias("component")))
        changed = moved.join(labels.withColumnRenamed("component", "old"), "id").select(
            "id", "component", (F.col("component") != F.col("old")).alias("changed")).checkpoint()
        labels = changed.select("id", "component")
        if not changed.where("changed").limit(1).count():
            return labels
