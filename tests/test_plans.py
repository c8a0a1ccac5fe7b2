"""Plan properties: no Python in the hot path, pruned scans, stable results."""

import os

import pytest

from opsframe.plans import fleet_jobs, hospital_jobs
from oracle_compare import normalise

PLAIN_JOBS = ["fleet_time_by_system", "fleet_top_tasks", "fleet_technician_profile",
              "fleet_unit_month_time", "hospital_daily_census", "hospital_service_scorecard",
              "hospital_unstaffed_week_events", "fleet_dedup_audit"]


def _job(name):
    return getattr(fleet_jobs, name, None) or getattr(hospital_jobs, name)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_udf(spark, data_root, name):
    plan = _plan(_job(name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = fleet_jobs.fleet_time_by_system(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("glosa" not in s and "ubicacion_tecnica" not in s for s in scans)


@pytest.mark.parametrize("name", ["fleet_time_by_system", "fleet_purge_duplicates",
                                  "hospital_absence_by_service", "hospital_daily_census"])
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(normalise([tuple(r) for r in _job(name)(spark, folder).collect()]))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
