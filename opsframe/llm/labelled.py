"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.operators.joins import sized_join
from opsframe.session import storage_root


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``max_rows`` labelled documents.

    The sample follows a hash of the id, so it is random with respect to the
    texts and the same in every run.  Null labels are left out.
    """
    storage_root(docs.sparkSession)
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
              .orderBy(F.xxhash64("doc_id", F.lit(label)), "doc_id").limit(max_rows))
    return sized_join(docs.select("doc_id", "text"), chosen, ["doc_id"], "inner").select("doc_id", "text", "label")
