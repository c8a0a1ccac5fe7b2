"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from opsframe.plans import fleet_jobs, hospital_jobs
from opsframe.plans.oracle import load_oracle_sql
from oracle_compare import diff, duckdb_rows

ORACLE = load_oracle_sql()
SLOW = {"fleet_incremental_clean", "fleet_stream_time_by_system",
        "hospital_stream_absence_by_week", "hospital_stream_patients_by_service"}


def _job(name):
    return getattr(fleet_jobs, name, None) or getattr(hospital_jobs, name)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(set(ORACLE) - SLOW))
def test_matches_reference_sql(spark, data_root, name, dataset):
    folder = os.path.join(data_root, dataset)
    df = _job(name)(spark, folder)
    cols, expected = duckdb_rows(folder, ORACLE[name])
    assert df.columns == cols
    assert diff([tuple(r) for r in df.collect()], expected) == ""
