"""Quality rules judged together with the host that a document comes from.

Each document is measured with a few counts.  The share of documents that fail
the rules is then taken per host and shrunk towards the typical host with a
beta prior fitted to all hosts, so that a host with three documents is not
condemned or trusted on three documents.  The host's verdict returns to its
documents:

* a host whose shrunk failure rate reaches ``reject_rate`` loses all documents;
* on a host at or below ``trust_rate``, a document that only fails a style rule stays;
* elsewhere a document that fails any rule goes.

Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsframe.operators.joins import sized_join
from opsframe.session import storage_root

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"


def _repeat_words(flagged: Column) -> Column:
    """Words covered by the three-word windows that start at the sorted positions ``flagged``."""
    gaps = F.zip_with(F.slice(flagged, 2, F.greatest(F.size(flagged) - 1, F.lit(0))),
                      F.slice(flagged, 1, F.greatest(F.size(flagged) - 1, F.lit(0))),
                      lambda after, at: F.least(after - at, F.lit(3)))
    total = F.aggregate(gaps, F.lit(0).cast("bigint"), lambda sum_, gap: sum_ + gap)
    return F.when(F.size(flagged) > 0, total + 3).otherwise(F.lit(0).cast("bigint"))


def document_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the counts that the rules use; a null text counts as empty.

    ``n_repeat_words`` counts the words that lie in a three-word window found
    at least twice in the text, its first occurrence included.  Windows are
    compared by 64-bit hashes.
    """
    text = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    split = text.select("doc_id", "source", F.length("text").alias("chars"),
                        F.length(F.regexp_replace("text", SYMBOLS, "")).alias("plain_chars"),
                        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
                        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    windows = split.select(
        "doc_id", "source", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.col("chars") - F.col("plain_chars")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                   F.zip_with(F.slice("words", 2, F.greatest(F.size("words") - 2, F.lit(0))),
                              F.slice("words", 3, F.greatest(F.size("words") - 2, F.lit(0))),
                              lambda b, c: F.struct(b.alias("b"), c.alias("c"))),
                   lambda a, bc: F.xxhash64(a, bc["b"], bc["c"])).alias("windows"))
    ordered = windows.withColumn("windows", F.array_sort(F.transform(
        "windows", lambda hash_, at: F.struct(hash_.alias("hash"), at.alias("at")))))
    repeated = F.filter("windows", lambda w, i: (w["hash"] == F.get("windows", i - 1)["hash"])
                        | (w["hash"] == F.get("windows", i + 1)["hash"]))
    flagged = ordered.withColumn("flagged", F.array_sort(F.transform(repeated, lambda w: w["at"]))).drop("windows")
    return flagged.withColumn("n_repeat_words", _repeat_words(F.col("flagged"))).drop("flagged")


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """Shrunk failure rate per source, from the boolean ``fails`` of every document.

    The beta prior has the mean of all documents and, by the method of moments,
    the spread that the hosts' rates have beyond chance.  Rates that chance
    explains give the strongest prior, so a few bad documents do not condemn a host.
    """
    hosts = judged.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.count_if("fails").alias("failed"))
    n, failed = F.col("n").cast("double"), F.col("failed").cast("double")
    sums = hosts.agg(F.sum(n).alias("docs"), F.sum(failed).alias("failed"), F.sum(n * n).alias("squares"),
                     F.sum(failed * failed / n).alias("own"), (F.count(F.lit(1)) - 1).alias("free")).withColumn("mean", F.col("failed") / F.col("docs"))
    spread = F.try_divide(F.col("own") - F.col("failed") * F.col("mean"), F.col("mean") * (1 - F.col("mean")))
    # By chance alone the spread is near the number of hosts less one; two standard errors more prove little.
    beyond = spread - F.col("free") - 2 * F.sqrt(2 * F.col("free"))
    alike = F.try_divide(beyond, F.col("docs") - F.col("squares") / F.col("docs") - F.col("free"))
    prior = sums.select("mean", F.when(alike > 0, F.greatest(F.lit(1.0), F.least(F.lit(1000.0), 1 / alike - 1))).otherwise(1000.0).alias("weight"))
    # The prior is a single row of two numbers.
    return hosts.withColumn("one", F.lit(1)).join(F.broadcast(prior.withColumn("one", F.lit(1))), "one").select(
        "source", ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("host_rate"))


def judge_by_host(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                  max_symbols_percent: int = 10, max_dup_lines_percent: int = 30,
                  reject_rate: float = 0.8, trust_rate: float = 0.02) -> DataFrame:
    """Counts, rule results and the final verdict for every document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  A null source is a host of its own.  A document fails outright
    (``base_failed``) with under ``min_words`` words or with more than
    ``max_repeat_percent`` of them repeated.  Style rules limit symbols per
    word and repeated lines.  Returns one row per input row with the counts,
    ``base_failed``, ``host_rate`` and ``kept``.
    """
    storage_root(docs.sparkSession)
    counts = document_counts(docs)
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    style = ((100 * F.col("n_symbols") > max_symbols_percent * F.col("n_words"))
             | (100 * F.col("n_dup_lines") > max_dup_lines_percent * F.col("n_lines")))
    judged = counts.withColumn("base_failed", base).withColumn("style_failed", style).withColumn(
        "fails", F.col("base_failed") | F.col("style_failed")).withColumn(
        "host", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("null"))).checkpoint()
    rates = host_failure_rates(judged.select(F.col("host").alias("source"), "fails")).withColumnRenamed("source", "host")
    kept = (~F.col("base_failed") & (F.col("host_rate") < reject_rate)
            & (~F.col("style_failed") | (F.col("host_rate") <= trust_rate)))
    return sized_join(judged, rates, ["host"], "inner").select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "style_failed", "host_rate", kept.alias("kept"))
