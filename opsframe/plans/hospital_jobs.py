"""Runnable hospital jobs: each reads the raw tables under ``data_dir`` and returns a DataFrame.

Reports over cleaned stays parse the dates lazily inside their own plan;
``hospital_clean_patients`` is the job that stores the typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.plans import beds_and_events
from opsframe.plans import hospital as h
from opsframe.session import fresh_location


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.clean_patients(h.read_patients(spark, data_dir))


def hospital_patients_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.read_patients(spark, data_dir)


def hospital_services_weekly_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.read_services_weekly(spark, data_dir)


def hospital_staff_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.read_staff(spark, data_dir)


def hospital_staff_schedule_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.read_staff_schedule(spark, data_dir)


def hospital_clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.write_clean_patients(h.read_patients(spark, data_dir),
                                  fresh_location(spark, "hospital_clean_patients"))


def hospital_date_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.date_preview(h.read_patients(spark, data_dir))


def hospital_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.patient_summary(_stays(spark, data_dir))


def hospital_patients_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.patients_by_service(_stays(spark, data_dir))


def hospital_avg_patients_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.avg_patients_per_service(_stays(spark, data_dir))


def hospital_stay_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.stay_lengths(_stays(spark, data_dir))


def hospital_stay_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.stay_extremes(_stays(spark, data_dir))


def hospital_stay_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.stay_by_service(_stays(spark, data_dir))


def hospital_repeated_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.repeated_patient_ids(h.read_patients(spark, data_dir))


def hospital_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.daily_census(_stays(spark, data_dir))


def hospital_approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.approx_stay_quantiles(_stays(spark, data_dir))


def hospital_approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.approx_distinct_patients(h.read_patients(spark, data_dir))


def hospital_months_by_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.months_by_refusals(h.read_services_weekly(spark, data_dir))


def hospital_months_by_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.months_by_satisfaction(h.read_services_weekly(spark, data_dir))


def hospital_capacity_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.capacity_vs_demand(h.read_services_weekly(spark, data_dir))


def hospital_expansion_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.expansion_needed(h.read_services_weekly(spark, data_dir))


def hospital_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.peak_demand(h.read_services_weekly(spark, data_dir))


def hospital_service_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.service_weeks(h.read_services_weekly(spark, data_dir))


def hospital_refusal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.refusal_rate(h.read_services_weekly(spark, data_dir))


def hospital_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.event_counts(h.read_services_weekly(spark, data_dir))


def hospital_event_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.event_demand(h.read_services_weekly(spark, data_dir))


def hospital_event_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.event_months(h.read_services_weekly(spark, data_dir))


def hospital_event_morale(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.event_morale(h.read_services_weekly(spark, data_dir))


def hospital_event_refusal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.event_refusal_rate(h.read_services_weekly(spark, data_dir))


def hospital_staff_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.staff_by_service(h.read_staff(spark, data_dir))


def hospital_staff_by_service_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.staff_by_service_role(h.read_staff(spark, data_dir))


def hospital_staff_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.staff_by_role(h.read_staff(spark, data_dir))


def hospital_attendance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.attendance_share(h.read_staff_schedule(spark, data_dir))


def hospital_absence_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.absence_by_service(h.read_staff_schedule(spark, data_dir))


def hospital_absence_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.absence_by_week(h.read_staff_schedule(spark, data_dir))


def hospital_unstaffed_week_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.unstaffed_week_count(h.read_staff_schedule(spark, data_dir))


def hospital_unstaffed_week_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.unstaffed_week_events(h.read_services_weekly(spark, data_dir),
                                   h.read_staff_schedule(spark, data_dir))


def hospital_unstaffed_by_service_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.unstaffed_by_service_event(h.read_services_weekly(spark, data_dir),
                                        h.read_staff_schedule(spark, data_dir))


def hospital_satisfaction_vs_morale(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.satisfaction_vs_morale(h.read_patients(spark, data_dir),
                                    h.read_services_weekly(spark, data_dir))


def hospital_service_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.service_scorecard(_stays(spark, data_dir), h.read_services_weekly(spark, data_dir),
                               h.read_staff_schedule(spark, data_dir))


def hospital_service_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.service_spellings({
        "patients": h.read_patients(spark, data_dir),
        "services_weekly": h.read_services_weekly(spark, data_dir),
        "staff": h.read_staff(spark, data_dir),
        "staff_schedule": h.read_staff_schedule(spark, data_dir),
    })


def hospital_schedule_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.schedule_orphans(h.read_staff(spark, data_dir), h.read_staff_schedule(spark, data_dir))


def hospital_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.quality_report(h.read_patients(spark, data_dir),
                            h.read_services_weekly(spark, data_dir),
                            h.read_staff_schedule(spark, data_dir),
                            fresh_location(spark, "hospital_quarantine"))


def _landing(data_dir: str, table: str) -> str:
    # A stream reads a pattern; this one matches exactly the table, be it a file or a folder of files.
    return f"{data_dir.rstrip('/')}/{{{table}.parquet}}"


def hospital_stream_absence_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    from opsframe.streaming import hospital_stream as hs
    state = fresh_location(spark, "hospital_stream_absence_by_week")
    hs.start_absence_by_week(spark, _landing(data_dir, "staff_schedule"), state).awaitTermination()
    return hs.latest_result(spark, state)


def hospital_stream_patients_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    from opsframe.streaming import hospital_stream as hs
    state = fresh_location(spark, "hospital_stream_patients_by_service")
    hs.start_patients_by_service(spark, _landing(data_dir, "patients"), state).awaitTermination()
    return hs.latest_result(spark, state).orderBy(F.desc("patients"), F.asc_nulls_first("service"))


def hospital_refusal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from opsframe.plans.models import refusal_forecast
    return refusal_forecast(h.read_services_weekly(spark, data_dir))


def hospital_staff_absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.absence_streaks(h.read_staff_schedule(spark, data_dir))


def hospital_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.readmissions(h.clean_patients(h.read_patients(spark, data_dir)))


def hospital_refusal_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.refusal_drivers(h.read_services_weekly(spark, data_dir), h.read_staff_schedule(spark, data_dir))


def hospital_service_week_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return h.service_week_occupancy(h.clean_patients(h.read_patients(spark, data_dir)),
                                    h.read_services_weekly(spark, data_dir))


def hospital_bed_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    return beds_and_events.bed_transfer(h.read_services_weekly(spark, data_dir))


def hospital_event_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return beds_and_events.event_effect(h.read_services_weekly(spark, data_dir))


def hospital_staff_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    return beds_and_events.staff_cover(h.clean_patients(h.read_patients(spark, data_dir)),
                                       h.read_services_weekly(spark, data_dir), h.read_staff_schedule(spark, data_dir))
