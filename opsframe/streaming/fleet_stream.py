"""Incremental cleaning of the maintenance log as raw files arrive.

The batch job removes every row of a work-operation key that occurs more
than once.  When rows arrive over time a key seen once may repeat later, so a
row already published must be withdrawn.  Without a table format that
supports MERGE, the clean table is kept as append-only Parquet tables, each
partitioned by micro-batch id:

* ``rows``      rows that were the only row of their key when they arrived,
                plus every row with a NULL key part (those are never purged);
* ``keys``      per batch, each non-NULL key seen and its row count;
* ``dead``      keys that had exactly one stored row and repeated in this batch;
* ``spellings`` every raw unit spelling seen, with a fixed representative of
                its case/accent group (see below);
* ``deltas``    per system spelling, the change in rows and repair time; readers
                add up the rows of one spelling.

The clean table is ``rows`` without the keys in ``dead`` (an anti-join), and
the repair-time share per system is a small aggregation over ``deltas``,
written after every batch.  A micro-batch only reads partitions of earlier
batches and overwrites its own partition, so replaying a batch after a
failure (Structured Streaming replays the same files for the same batch id)
writes the same data again: nothing is lost or counted twice.

Unit codes match ignoring case and accents.  So that the large tables join on
plain binary keys (hash partitioning, no collation-aware sorting), each raw
spelling maps to a representative that never changes once assigned: the
smallest spelling of its group in the batch that first saw the group.  The
dictionary is as small as the set of distinct spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from opsframe.functions.numeric import exact_pct
from opsframe.functions.text import ci
from opsframe.operators.cleaning import any_null
from opsframe.operators.joins import MAX_BROADCAST_ROWS
from opsframe.plans import fleet
from opsframe.session import path_join
from opsframe.sources.schemas import MAINTENANCE_CLEAN, MAINTENANCE_RAW

KEY = ["equipo", "fecha", "numero_otm", "operacion"]
UNIT = "__unit"
BIN_KEY = [UNIT, "fecha", "numero_otm", "operacion"]
BATCH = "batch"
# Largest spelling dictionary broadcast to every task; beyond it the
# dictionary is joined with a shuffle join.
MAX_BROADCAST_SPELLINGS = 500_000

_KEY_FIELDS = [T.StructField(UNIT, T.StringType())] + [
    f for f in MAINTENANCE_CLEAN.fields if f.name in KEY[1:]]
ROWS_SCHEMA = T.StructType([*MAINTENANCE_CLEAN.fields, T.StructField(UNIT, T.StringType()),
                            T.StructField(BATCH, T.LongType())])
KEYS_SCHEMA = T.StructType([*_KEY_FIELDS, T.StructField("n", T.LongType()),
                            T.StructField(BATCH, T.LongType())])
DEAD_SCHEMA = T.StructType([*_KEY_FIELDS, T.StructField(BATCH, T.LongType())])
DELTAS_SCHEMA = T.StructType([
    T.StructField(fleet.SYSTEM, T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("time", T.LongType()), T.StructField("timed", T.LongType()),
    T.StructField(BATCH, T.LongType())])
SPELLINGS_SCHEMA = T.StructType([T.StructField("equipo", T.StringType()),
                                 T.StructField(UNIT, T.StringType()),
                                 T.StructField(BATCH, T.LongType())])
_SCHEMAS = {"rows": ROWS_SCHEMA, "keys": KEYS_SCHEMA, "dead": DEAD_SCHEMA,
            "deltas": DELTAS_SCHEMA, "spellings": SPELLINGS_SCHEMA}


class IncrementalCleanLog:
    """The incrementally maintained clean log under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def path(self, part: str) -> str:
        return path_join(self.state_dir, part)

    def initialise(self) -> None:
        """Give each table an empty partition so it can always be read; safe to repeat on every start."""
        for part, schema in _SCHEMAS.items():
            fields = T.StructType([f for f in schema.fields if f.name != BATCH])
            self.spark.createDataFrame([], fields).write.mode("overwrite").parquet(
                self.path(f"{part}/{BATCH}=-1"))

    def _table(self, part: str, before: int | None = None) -> DataFrame:
        df = self.spark.read.schema(_SCHEMAS[part]).parquet(self.path(part))
        return df if before is None else df.where(F.col(BATCH) < before)

    def _write(self, df: DataFrame, part: str, batch_id: int) -> None:
        df.drop(BATCH).write.mode("overwrite").parquet(self.path(f"{part}/{BATCH}={batch_id}"))

    def process_batch(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of raw rows into the clean log."""
        prepared = fleet.prepare(raw_batch).persist()
        held = [prepared]
        try:
            self._merge(prepared, batch_id, held)
        finally:
            for df in held:
                df.unpersist()

    def _spellings(self, prepared: DataFrame, batch_id: int, held: list) -> DataFrame:
        """Extend the spelling dictionary with this batch's new unit spellings."""
        known = self._table("spellings", before=batch_id).drop(BATCH)
        new = (prepared.select("equipo").where(F.col("equipo").isNotNull()).distinct()
               .join(known, "equipo", "left_anti"))
        reps = known.groupBy(ci("equipo").alias("__k")).agg(F.min(UNIT).alias("__known"))
        first_seen = F.min("equipo").over(Window.partitionBy(ci("equipo")))
        added = (new.withColumn("__k", ci("equipo")).join(reps, "__k", "left")
                 .select("equipo", F.coalesce("__known", first_seen).alias(UNIT)))
        self._write(added, "spellings", batch_id)
        spellings = self._table("spellings", before=batch_id + 1).drop(BATCH).persist()
        held.append(spellings)
        return spellings

    def _merge(self, prepared: DataFrame, batch_id: int, held: list) -> None:
        spellings = self._spellings(prepared, batch_id, held)
        small = spellings.count() <= MAX_BROADCAST_SPELLINGS
        rows = prepared.join(F.broadcast(spellings) if small else spellings, "equipo", "left")
        batch_keys = rows.where(~any_null(KEY)).groupBy(*BIN_KEY).agg(F.count(F.lit(1)).alias("n")).persist()
        held.append(batch_keys)
        # Everything read here comes from earlier batches' partitions; every
        # output goes to this batch's own partition.
        self._write(batch_keys, "keys", batch_id)
        # Only the history of this batch's keys is grouped.
        prior = (self._table("keys", before=batch_id)
                 .join(batch_keys.select(*BIN_KEY), BIN_KEY, "left_semi").groupBy(*BIN_KEY)
                 .agg(F.sum("n").alias("n_prior")))
        repeated = batch_keys.where(F.col("n") > 1).select(*BIN_KEY, F.lit(0).alias("n_prior")).unionByName(prior).persist()
        held.append(repeated)
        newly_dead = repeated.where(F.col("n_prior") == 1).select(*BIN_KEY)
        # Most keys occur once, so the few others are looked up; a key with a NULL part matches none of them.
        few = repeated.count() <= MAX_BROADCAST_ROWS
        kept = rows.join(F.broadcast(repeated) if few else repeated.hint("merge"), BIN_KEY, "left_anti")
        if not (small and few):  # joins that shuffle the rows run once
            held.append(kept.persist())
        added = fleet.recode_systems(fleet.add_crew_size(kept)).select(*fleet.CLEAN_COLUMNS, UNIT)
        removed = self._table("rows", before=batch_id).join(newly_dead, BIN_KEY, "left_semi")
        changes = (kept.select(fleet.SYSTEM, F.lit(1).alias("sign"), fleet.TIME)
                   .unionByName(removed.select(fleet.SYSTEM, F.lit(-1).alias("sign"), fleet.TIME))
                   .groupBy(fleet.SYSTEM).agg(
                       F.sum("sign").cast("long").alias("rows"),
                       F.sum(F.col("sign") * F.col(fleet.TIME)).cast("long").alias("time"),
                       F.sum(F.when(F.col(fleet.TIME).isNotNull(), F.col("sign"))).cast("long")
                       .alias("timed")))
        # Names are few once grouped; those of removed rows are recoded already and stay as they are.
        self._write(fleet.recode_systems(changes), "deltas", batch_id)
        self._write(added, "rows", batch_id)
        self._write(newly_dead, "dead", batch_id)
        self._write_share(batch_id)

    def stored_rows(self, before: int | None = None) -> DataFrame:
        """Stored rows minus withdrawn keys, as of the batches before ``before``."""
        dead = self._table("dead", before).drop(BATCH)
        return self._table("rows", before).join(dead, BIN_KEY, "left_anti")

    def current(self) -> DataFrame:
        """The clean log as it stands."""
        return self.stored_rows().select(*fleet.CLEAN_COLUMNS)

    def time_by_system(self) -> DataFrame:
        """Repair time and its share per system over the current clean log."""
        per_spelling = self._table("deltas").groupBy(fleet.SYSTEM).agg(
            F.sum("rows").alias("rows"), F.sum("time").alias("time"),
            F.sum("timed").alias("timed"))
        # Only spellings that still have rows decide a group's shown spelling.
        live = per_spelling.where(F.col("rows") > 0).groupBy(ci(fleet.SYSTEM).alias("__k")).agg(
            F.min(fleet.SYSTEM).alias(fleet.SYSTEM), F.sum("time").alias("time"),
            F.sum("timed").alias("timed"))
        total_time = F.when(F.col("timed") > 0, F.col("time"))
        # One row per system group: a window over all of them is small.
        shaped = live.select(fleet.SYSTEM, total_time.alias("total_time")).withColumn(
            "__grand", F.sum("total_time").over(Window.partitionBy()))
        return shaped.select(fleet.SYSTEM, "total_time",
                             exact_pct("total_time", "__grand", 2).alias("time_pct"))

    def _write_share(self, batch_id: int) -> None:
        # Each batch writes its own result folder; readers take the latest
        # batch's folder, so they never see a half-written result.
        target = self.path(f"time_by_system/{BATCH}={batch_id}")
        self.time_by_system().write.mode("overwrite").parquet(target)

    def time_by_system_result(self) -> DataFrame:
        """The share table written after the last completed batch."""
        results = self.spark.read.parquet(self.path("time_by_system"))
        last = results.agg(F.max(BATCH)).scalar()
        return results.where(F.col(BATCH) == last).drop(BATCH).orderBy(
            F.desc_nulls_last("time_pct"), F.asc_nulls_first(fleet.SYSTEM))


def start_incremental_clean(spark: SparkSession, source: str, state_dir: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            log: IncrementalCleanLog | None = None) -> tuple[StreamingQuery, IncrementalCleanLog]:
    """Start the stream that merges raw files under ``source`` into the clean log.

    ``source`` is a folder (or glob pattern) where raw Parquet files land.
    Progress lives in ``state_dir/_checkpoint``; starting again with the same
    ``state_dir`` resumes after the last committed batch.  A ``log`` of another
    kind may take more from each batch.
    """
    log = log or IncrementalCleanLog(spark, state_dir)
    log.initialise()
    reader = spark.readStream.schema(MAINTENANCE_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(source).writeStream
              .foreachBatch(log.process_batch)
              .option("checkpointLocation", log.path("_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), log


def run_incremental_clean(spark: SparkSession, source: str, state_dir: str,
                          max_files_per_trigger: int | None = None,
                          log: IncrementalCleanLog | None = None) -> IncrementalCleanLog:
    """Process every file available under ``source`` and return the clean log handle."""
    query, log = start_incremental_clean(spark, source, state_dir, max_files_per_trigger, log=log)
    query.awaitTermination()
    return log
