"""Workshop visits of every unit, kept current while log rows stream in.

Each batch goes into the incrementally cleaned log first.  Then only the units
that it touched get their visits anew, from their own rows, late ones included.
Their visits are written beside the batch; a unit's latest batch holds what is
valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.plans.fleet import TIME
from opsframe.streaming.fleet_stream import (
    BATCH, MAX_BROADCAST_SPELLINGS, UNIT, IncrementalCleanLog, run_incremental_clean,
)

VISIT = "visit_start date, visit_end date, visit_days int, operations bigint, total_time bigint"


def unit_visits(rows: DataFrame, max_gap: int = 1) -> DataFrame:
    """Visits of each ``__unit``: longest runs of dates at most ``max_gap`` days apart."""
    unit = Window.partitionBy(UNIT)
    # One row per unit, spelling and date, however many operations that day had. Rows of one date fall into one visit.
    days = rows.where(F.col("fecha").isNotNull()).groupBy(UNIT, "equipo", "fecha").agg(
        F.count(F.lit(1)).alias("operations"), F.sum(TIME).alias("total_time"))
    opens = F.coalesce(F.datediff("fecha", F.lag("fecha").over(unit.orderBy("fecha"))) > max_gap, F.lit(True))
    numbered = days.withColumn("opens", opens).withColumn("visit", F.count_if("opens").over(unit.orderBy("fecha"))).withColumn(
        "equipo", F.min("equipo").over(unit))
    return numbered.groupBy(UNIT, "equipo", "visit").agg(
        F.min("fecha").alias("visit_start"), F.max("fecha").alias("visit_end"),
        (F.datediff(F.max("fecha"), F.min("fecha")) + 1).alias("visit_days"),
        F.sum("operations").alias("operations"), F.sum("total_time").alias("total_time")).drop("visit")


class ShopVisitLog(IncrementalCleanLog):
    """The cleaned log with the visits of its units under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, max_gap: int = 1):
        super().__init__(spark, state_dir)
        self.max_gap = max_gap

    def _merge(self, prepared: DataFrame, batch_id: int, held: list) -> None:
        super()._merge(prepared, batch_id, held)
        # The batch is still held, so its units are found without reading stored rows.
        touched = self._table("spellings", before=batch_id + 1).join(
            prepared.select("equipo").distinct(), "equipo", "left_semi").select(UNIT).distinct().persist()
        held.append(touched)
        few = touched.count() <= MAX_BROADCAST_SPELLINGS
        rows = self.stored_rows(before=batch_id + 1).join(F.broadcast(touched) if few else touched, UNIT, "left_semi")
        # A unit whose rows have all left again keeps a row without a visit, which replaces its earlier ones.
        visits = touched.join(unit_visits(rows, self.max_gap), UNIT, "left")
        visits.write.mode("overwrite").parquet(self.path(f"visits/{BATCH}={batch_id}"))

    def visits(self) -> DataFrame:
        """Current visits of all units."""
        stored = self.spark.read.schema(f"{UNIT} string, equipo string, {VISIT}, {BATCH} bigint").parquet(self.path("visits"))
        latest = F.max(BATCH).over(Window.partitionBy(UNIT))
        return stored.withColumn("latest", latest).where((F.col(BATCH) == F.col("latest")) & F.col("visit_start").isNotNull()).select(
            "equipo", "visit_start", "visit_end", "visit_days", "operations", "total_time")


def run_shop_visits(spark: SparkSession, source: str, state_dir: str, max_gap: int = 1,
                    max_files_per_trigger: int | None = None) -> ShopVisitLog:
    """Process every file available under ``source``; call again to go on with new ones."""
    log = ShopVisitLog(spark, state_dir, max_gap)
    run_incremental_clean(spark, source, state_dir, max_files_per_trigger, log)
    return log
