"""Weekly absence and per-service stay figures kept current as records stream in.

Both are Structured Streaming aggregations whose running state (counts and
sums, never means) lives in the query's checkpoint, so a restart resumes from
the last committed batch without losing or re-counting rows.  After every
micro-batch the complete aggregate is turned into the report and written to a
folder of its own, named by batch id; readers take the latest one.

Stays are aggregated per raw service spelling in the stream (a plain binary
key, cheap to keep in the state store) and merged ignoring case and accents
only when the small per-spelling result is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from opsframe.functions.numeric import exact_mean, exact_pct
from opsframe.functions.text import ci
from opsframe.session import path_join
from opsframe.sources.schemas import PATIENTS_RAW, STAFF_SCHEDULE

BATCH = "batch"


def _start(spark: SparkSession, source: str, schema: T.StructType, state_dir: str,
           aggregate: Callable[[DataFrame], DataFrame],
           finish: Callable[[DataFrame], DataFrame],
           max_files_per_trigger: int | None, available_now: bool) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    result_dir = path_join(state_dir, "result")

    def publish(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(path_join(result_dir, f"{BATCH}={batch_id}"))

    writer = (aggregate(reader.parquet(source)).writeStream.outputMode("complete")
              .foreachBatch(publish)
              .option("checkpointLocation", path_join(state_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The report written after the last completed micro-batch."""
    results = spark.read.parquet(path_join(state_dir, "result"))
    last = results.agg(F.max(BATCH)).scalar()
    return results.where(F.col(BATCH) == last).drop(BATCH)


def _weekly_counts(shifts: DataFrame) -> DataFrame:
    return shifts.groupBy("week").agg(
        F.count_if(F.col("present") == 1).alias("presences"),
        F.count_if(F.col("present") == 0).alias("absences"),
        F.count(F.lit(1)).alias("shifts"))


def _weekly_report(counts: DataFrame) -> DataFrame:
    return counts.select("week", "presences", "absences", "shifts",
                         exact_pct("absences", "shifts", 2).alias("absence_pct"))


def start_absence_by_week(spark: SparkSession, source: str, state_dir: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Stream shift records under ``source`` into the weekly absence report."""
    return _start(spark, source, STAFF_SCHEDULE, state_dir, _weekly_counts, _weekly_report,
                  max_files_per_trigger, available_now)


def _service_sums(stays: DataFrame) -> DataFrame:
    return stays.groupBy("service").agg(
        F.count("patient_id").alias("patients"),
        F.sum("satisfaction").alias("sat"), F.count("satisfaction").alias("sat_n"),
        F.sum("age").alias("age"), F.count("age").alias("age_n"))


def _service_report(sums: DataFrame) -> DataFrame:
    merged = sums.groupBy(ci("service").alias("__k")).agg(
        F.min("service").alias("service"), F.sum("patients").alias("patients"),
        F.sum("sat").alias("sat"), F.sum("sat_n").alias("sat_n"),
        F.sum("age").alias("age"), F.sum("age_n").alias("age_n"))
    return merged.select("patients", "service",
                         exact_mean("sat", "sat_n").alias("avg_satisfaction"),
                         exact_mean("age", "age_n").alias("avg_age"))


def start_patients_by_service(spark: SparkSession, source: str, state_dir: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Stream stay records under ``source`` into stays, satisfaction and age per service."""
    return _start(spark, source, PATIENTS_RAW, state_dir, _service_sums, _service_report,
                  max_files_per_trigger, available_now)
