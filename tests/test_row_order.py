"""Ordered reports return their rows in the stated order."""

import os

import pytest

from opsframe.plans import fleet, fleet_jobs, hospital_jobs

# Sort columns of each report; a minus marks a descending one.
FLEET = {
    "fleet_system_frequency": ["-operations", "denominacion_sistema"],
    "fleet_time_by_system": ["-time_pct", "denominacion_sistema"],
    "fleet_time_by_unit": ["-total_time", "equipo"],
    "fleet_time_by_month": ["-total_time", "year", "month"],
    "fleet_technician_workload": ["-total_time", "responsable"],
    "fleet_technician_span": ["-span_days", "responsable"],
    "fleet_contract_type": ["-span_days", "responsable"],
    "fleet_top_tasks": ["-time_pct", "glosa"],
}
HOSPITAL = {
    "hospital_patients_by_service": ["-patients", "service"],
    "hospital_stay_lengths": ["arrival_date"],
    "hospital_stay_by_service": ["-avg_stay_days", "service"],
    "hospital_months_by_refusals": ["-refused", "month"],
    "hospital_months_by_satisfaction": ["avg_satisfaction", "month"],
    "hospital_peak_demand": ["-peak_ratio", "service"],
    "hospital_refusal_rate": ["-refused_pct", "month"],
    "hospital_event_months": ["event", "month"],
    "hospital_event_morale": ["avg_morale"],
    "hospital_event_refusal_rate": ["-refused_pct", "event"],
    "hospital_staff_by_service": ["-staff", "service"],
    "hospital_unstaffed_week_events": ["week", "event"],
    "hospital_unstaffed_by_service_event": ["-unstaffed_weeks", "service", "event"],
    "hospital_satisfaction_vs_morale": ["-avg_satisfaction", "service"],
}


def _assert_ordered(df, columns):
    # A few rows can be in order by chance, so the plan must sort all of them as well.
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "], true" in plan
    # Rows are sorted by the last column first; NULLs come last in descending columns, else first.
    rows = df.collect()
    expected = list(rows)
    for column in reversed(columns):
        name, descending = column.lstrip("-"), column.startswith("-")
        # Python keeps the order of equals when it sorts in reverse, too.
        known = sorted((r for r in expected if r[name] is not None), key=lambda r: r[name], reverse=descending)
        missing = [r for r in expected if r[name] is None]
        expected = known + missing if descending else missing + known
    assert len(rows) > 1
    assert [[r[c.lstrip("-")] for c in columns] for r in rows] == [[r[c.lstrip("-")] for c in columns] for r in expected]


@pytest.fixture(scope="module")
def stored_log(spark, data_root, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("clean") / "log")
    fleet.write_clean_log(fleet.read_raw(spark, os.path.join(data_root, "odd")), location)
    return location


@pytest.mark.parametrize("name", FLEET)
def test_fleet_reports_are_ordered(spark, data_root, stored_log, name):
    _assert_ordered(getattr(fleet_jobs, name)(spark, os.path.join(data_root, "odd"), stored_log), FLEET[name])


@pytest.mark.parametrize("name", HOSPITAL)
def test_hospital_reports_are_ordered(spark, data_root, name):
    _assert_ordered(getattr(hospital_jobs, name)(spark, os.path.join(data_root, "odd")), HOSPITAL[name])


@pytest.mark.parametrize("name", ["fleet_time_by_unit", "fleet_workload_report", "fleet_returns_by_contract"])
def test_reports_from_the_stored_log_equal_those_from_raw_rows(spark, data_root, stored_log, name):
    job, folder = getattr(fleet_jobs, name), os.path.join(data_root, "odd")
    # The folder of raw tables is not read when a stored log is given.
    stored, raw = job(spark, "/no/such/folder", stored_log), job(spark, folder)
    assert sorted(stored.collect(), key=str) == sorted(raw.collect(), key=str)
