"""Clean and mix a corpus: from raw documents to the rows to train on.

Each stage works on what the one before it kept.  ``run`` stores every result
as Parquet in the session's shared storage folder, so a stage that fails can be
repeated without the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm.decontamination import remove_leaks
from opsframe.llm.mixing import draw_mix
from opsframe.llm.near_duplicates import drop_near_duplicates
from opsframe.llm.queries import read
from opsframe.llm.repeated_passages import drop_repeated_passages
from opsframe.llm.toxicity import learn_toxicity, remove_toxic
from opsframe.sources.tables import write_fresh


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a model learned from the labelled ones."""
    return remove_toxic(docs, learn_toxicity(docs, read(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and count the characters anew."""
    return drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_leaks(docs, read(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw every source to its share; a document taken several times has a row for each ``copy``."""
    return draw_mix(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_fresh(stage(spark, docs, sf_dir), spark, name.replace(" ", "-")))
    return docs
