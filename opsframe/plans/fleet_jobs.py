"""Runnable fleet jobs: each reads the raw log under ``data_dir`` and returns a DataFrame.

Reports over the cleaned log clean the raw table themselves, so each job is
self-contained.  To clean once for many reports, store the log with
``fleet_clean_log`` or ``fleet.write_clean_log`` and pass its folder to each
report as ``clean_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsframe.plans import fleet, reliability
from opsframe.plans.task_wordings import task_wordings
from opsframe.session import fresh_location


def _clean(spark: SparkSession, data_dir: str, clean_log: str | None) -> DataFrame:
    if clean_log is not None:
        return fleet.read_clean_log(spark, clean_log)
    return fleet.clean_log(fleet.read_raw(spark, data_dir))


def _stored_clean(spark: SparkSession, data_dir: str, clean_log: str | None) -> DataFrame:
    """The cleaned log as a stored table, for reports that read it several times."""
    if clean_log is not None:
        return fleet.read_clean_log(spark, clean_log)
    return fleet.write_clean_log(fleet.read_raw(spark, data_dir), fresh_location(spark, "clean_log"))


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.prepare(fleet.read_raw(spark, data_dir))


def fleet_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.read_raw(spark, data_dir)


def fleet_parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.parsed_dates_preview(fleet.read_raw(spark, data_dir))


def fleet_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.duplicate_keys(_prepared(spark, data_dir))


def fleet_unit_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.unit_day(_prepared(spark, data_dir))


def fleet_working_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.working_copy(fleet.read_raw(spark, data_dir),
                              fresh_location(spark, "fleet_working_copy"))


def fleet_purge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.purge_duplicates(_prepared(spark, data_dir))


def fleet_dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.dedupe_keep_first(_prepared(spark, data_dir))


def fleet_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.dedup_audit(_prepared(spark, data_dir))


def fleet_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.rename(fleet.read_raw(spark, data_dir))


def fleet_crew_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.add_crew_size(fleet.purge_duplicates(_prepared(spark, data_dir)))


def fleet_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.write_clean_log(fleet.read_raw(spark, data_dir),
                                 fresh_location(spark, "fleet_clean_log"))


def fleet_system_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.system_names(fleet.purge_duplicates(_prepared(spark, data_dir)))


def fleet_system_names_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.system_names(fleet.purge_duplicates(_prepared(spark, data_dir)),
                              fleet.DEFAULT_SYSTEM_FRAGMENT)


def fleet_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.quality_report(fleet.read_raw(spark, data_dir),
                                fresh_location(spark, "fleet_quarantine"))


def fleet_technician_same_day_conflicts(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.technician_same_day_conflicts(_clean(spark, data_dir, clean_log))


def fleet_unit_count(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.unit_count(_clean(spark, data_dir, clean_log))


def fleet_date_range(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.date_range(_clean(spark, data_dir, clean_log))


def fleet_order_classes(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.order_classes(_clean(spark, data_dir, clean_log))


def fleet_system_frequency(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.system_frequency(_clean(spark, data_dir, clean_log))


def fleet_unit_month_time(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.unit_month_time(_clean(spark, data_dir, clean_log))


def fleet_technician_profile(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.technician_profile(_clean(spark, data_dir, clean_log))


def fleet_system_time_by_month(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.system_time_by_month(_clean(spark, data_dir, clean_log))


def fleet_approx_unit_count(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.approx_unit_count(_clean(spark, data_dir, clean_log))


def fleet_approx_repair_time_quantiles(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.approx_repair_time_quantiles(_clean(spark, data_dir, clean_log))


def fleet_time_by_unit(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.time_by_unit(_clean(spark, data_dir, clean_log))


def fleet_time_by_year(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.time_by_year(_clean(spark, data_dir, clean_log))


def fleet_time_by_month(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.time_by_month(_clean(spark, data_dir, clean_log))


def fleet_technician_workload(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.technician_workload(_clean(spark, data_dir, clean_log))


def fleet_technician_repeats(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.technician_repeats(_clean(spark, data_dir, clean_log))


def fleet_technician_repeats_full(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.technician_repeats_full(_clean(spark, data_dir, clean_log))


def fleet_technician_span(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.technician_span(_clean(spark, data_dir, clean_log))


def fleet_contract_type(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.contract_type(_clean(spark, data_dir, clean_log))


def fleet_top_tasks(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.top_tasks(_clean(spark, data_dir, clean_log))


def fleet_time_by_system(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.time_by_system(_clean(spark, data_dir, clean_log))


def _landing(data_dir: str, table: str) -> str:
    # A stream reads a pattern; this one matches exactly the table, be it a file or a folder of files.
    return f"{data_dir.rstrip('/')}/{{{table}.parquet}}"


def fleet_incremental_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    from opsframe.streaming.fleet_stream import run_incremental_clean
    log = run_incremental_clean(spark, _landing(data_dir, "mtt_camiones"),
                                fresh_location(spark, "fleet_incremental_clean"))
    return log.current()


def fleet_stream_time_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    from opsframe.streaming.fleet_stream import run_incremental_clean
    log = run_incremental_clean(spark, _landing(data_dir, "mtt_camiones"),
                                fresh_location(spark, "fleet_stream_time_by_system"))
    return log.time_by_system_result()


def fleet_repair_time_model(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    from opsframe.plans.models import repair_time_model
    return repair_time_model(_clean(spark, data_dir, clean_log))


def fleet_unit_downtime_gaps(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.unit_downtime_gaps(_clean(spark, data_dir, clean_log))


def fleet_system_unit_concentration(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.system_unit_concentration(_clean(spark, data_dir, clean_log))


def fleet_returns_by_contract(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.returns_by_contract(_stored_clean(spark, data_dir, clean_log))


def fleet_workload_report(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.workload_report(_stored_clean(spark, data_dir, clean_log))


def fleet_standard_codes(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return fleet.standard_codes(_clean(spark, data_dir, clean_log))


def fleet_repair_time_outliers(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return reliability.repair_time_outliers(_stored_clean(spark, data_dir, clean_log))


def fleet_time_to_next_failure(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return reliability.time_to_next_failure(_stored_clean(spark, data_dir, clean_log))


def fleet_failure_sequences(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return reliability.failure_sequences(_stored_clean(spark, data_dir, clean_log))


def fleet_season_shift(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return reliability.season_shift(_stored_clean(spark, data_dir, clean_log))


def fleet_task_wordings(spark: SparkSession, data_dir: str, clean_log: str | None = None) -> DataFrame:
    return task_wordings(_clean(spark, data_dir, clean_log))


def fleet_shop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    from opsframe.streaming.shop_visits import run_shop_visits
    return run_shop_visits(spark, _landing(data_dir, "mtt_camiones"), fresh_location(spark, "fleet_shop_visits")).visits()
