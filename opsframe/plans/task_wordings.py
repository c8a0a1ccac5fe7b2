"""Bring differently worded descriptions of one maintenance task together.

Technicians type the same task with other spacing, punctuation and little words,
and often add the serial number of the part.  What remains without these, the
task's words in order, tells tasks apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsframe.operators.canonical import with_canonical
from opsframe.operators.grouping import group_ci, rows, total
from opsframe.operators.joins import sized_join
from opsframe.plans.fleet import TIME
from opsframe.session import storage_root

# "S/N" and the code after it.
SERIAL_NUMBER = r"(?i)(?<![\p{L}\p{N}])s\s*/\s*n(?![\p{L}\p{N}])[^\p{L}\p{N}]*[\p{L}\p{N}]*(?:-[\p{L}\p{N}]+)*"
# Spanish articles and prepositions that carry no meaning of their own in a task.
LITTLE_WORDS = ("a", "al", "de", "del", "el", "en", "la", "las", "los")


def task_words(text: str | Column) -> Column:
    """The words of a task description that tell it from other tasks."""
    no_serial = F.regexp_replace(text, SERIAL_NUMBER, " ")
    words = F.regexp_replace(no_serial, r"[^\p{L}\p{M}\p{N}]+", " ")
    return F.trim(F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")), rf"(?i)(?: (?:{'|'.join(LITTLE_WORDS)})(?= ))+", ""))


def task_wordings(c: DataFrame) -> DataFrame:
    """Every wording in the cleaned log with the wording that stands for its task.

    That is the one used most often; of equals the shortest, then the smallest.
    Rows without a description are left out.
    """
    storage_root(c.sparkSession)
    wordings = group_ci(c.where(F.col("glosa").isNotNull()), ["glosa"], {"operations": rows(), "total_time": total(TIME)})
    keyed = with_canonical(wordings.withColumn("words", task_words("glosa")).checkpoint(), "words", "same")
    # A task may have a wording for each serial number, so its name is found before the shuffle.
    named = keyed.groupBy("same").agg(
        F.min(F.struct((-F.col("operations")).alias("less"), F.length("glosa").alias("length"), "glosa"))["glosa"].alias("task"))
    return sized_join(keyed, named, ["same"], "inner").select("glosa", "task", "operations", "total_time")
