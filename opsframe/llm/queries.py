"""Jobs that apply the training-text operators to the tables under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm import (decontamination, host_rules, language_model, line_quality, main_text, mixing, near_duplicates,
                          packing, repeated_passages, toxicity)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def fold(folds: int) -> F.Column:
    """Fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(read(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document, by three-word shingles and a similarity of 85% or more."""
    return near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"), shingle_size=3, threshold=0.85)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with every benchmark item that it contains."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_log_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; fold 1 of 5 is held out from learning."""
    return language_model.score_documents(read(spark, data_dir, "documents"), "crc32(cast(doc_id as string)) % 5 <> 1")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of fold 0 of 5 are held out from learning."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(docs, read(spark, data_dir, "labels").where(fold(5) != 0))
    return toxicity.score_toxicity(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels of fold 1 of 3 are held out from learning."""
    docs = read(spark, data_dir, "documents")
    model = line_quality.learn_quality(docs, read(spark, data_dir, "labels").where(fold(3) != 1))
    return line_quality.score_quality(docs, model).select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, with its source as the host."""
    return host_rules.judge_by_host(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    return repeated_passages.digest_repeats(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in training sequences of 2,048 tokens, with a checksum of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        packed = packing.pack_documents(read(spark, data_dir, "documents"), file.read())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
