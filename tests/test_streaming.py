"""Streaming jobs end equal to their batch versions across restarts and replays."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from opsframe.plans import fleet, fleet_jobs, hospital, hospital_jobs
from opsframe.sources.schemas import MAINTENANCE_RAW
from opsframe.streaming import fleet_stream
from opsframe.streaming import hospital_stream as hs
from opsframe.streaming.fleet_stream import IncrementalCleanLog, run_incremental_clean
from oracle_compare import normalise


def _split(table_path, folder, parts):
    """Write the table's rows, in file order, as ``parts`` consecutive files."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_path)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def _stage(src_dir, landing, first, last):
    os.makedirs(landing, exist_ok=True)
    for name in sorted(os.listdir(src_dir))[first:last]:
        shutil.copy(os.path.join(src_dir, name), os.path.join(landing, name))


def test_incremental_clean_survives_restart_and_replay(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    parts, landing, state = os.path.join(scratch, "parts"), os.path.join(scratch, "in"), \
        os.path.join(scratch, "state")
    _split(os.path.join(odd, "mtt_camiones.parquet"), parts, 5)
    _stage(parts, landing, 0, 3)
    run_incremental_clean(spark, landing, state, max_files_per_trigger=1)
    _stage(parts, landing, 3, 5)  # later files repeat keys published earlier
    log = run_incremental_clean(spark, landing, state, max_files_per_trigger=1)
    expected = fleet.clean_log(fleet.read_raw(spark, odd))
    assert _rows(log.current()) == _rows(expected)
    assert _rows(log.time_by_system_result()) == _rows(fleet.time_by_system(expected))
    # Forget the last commit, as after a crash between writing a batch and
    # committing it: the restarted query must replay that batch.
    commits = os.path.join(state, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    log = run_incremental_clean(spark, landing, state, max_files_per_trigger=1)  # replays a batch
    assert _rows(log.current()) == _rows(expected)
    assert _rows(log.time_by_system_result()) == _rows(fleet.time_by_system(expected))


def test_absence_stream_matches_batch_after_restart(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    parts, landing, state = os.path.join(scratch, "parts"), os.path.join(scratch, "in"), \
        os.path.join(scratch, "state")
    _split(os.path.join(odd, "staff_schedule.parquet"), parts, 4)
    _stage(parts, landing, 0, 2)
    hs.start_absence_by_week(spark, landing, state, max_files_per_trigger=1).awaitTermination()
    _stage(parts, landing, 2, 4)
    hs.start_absence_by_week(spark, landing, state, max_files_per_trigger=1).awaitTermination()
    expected = hospital.absence_by_week(hospital.read_staff_schedule(spark, odd))
    assert _rows(hs.latest_result(spark, state)) == _rows(expected)


def test_patients_stream_matches_batch(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    parts, state = os.path.join(scratch, "parts"), os.path.join(scratch, "state")
    _split(os.path.join(odd, "patients.parquet"), parts, 3)
    hs.start_patients_by_service(spark, parts, state, max_files_per_trigger=1).awaitTermination()
    expected = hospital.patients_by_service(hospital.read_patients(spark, odd))
    assert _rows(hs.latest_result(spark, state)) == _rows(expected)


def test_streams_ignore_tables_with_similar_names(spark, data_root, scratch):
    for table in ("patients", "mtt_camiones"):
        for name in (table, f"{table}_archive"):
            shutil.copy(os.path.join(data_root, "sf0.001", f"{table}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    assert _rows(hospital_jobs.hospital_stream_patients_by_service(spark, scratch)) == _rows(
        hospital.patients_by_service(hospital.read_patients(spark, scratch)))
    assert _rows(fleet_jobs.fleet_incremental_clean(spark, scratch)) == _rows(fleet.clean_log(fleet.read_raw(spark, scratch)))


def test_incremental_clean_starts_after_an_interrupted_first_start(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    state = os.path.join(scratch, "state")
    IncrementalCleanLog(spark, state).initialise()
    for part in os.listdir(state):
        if part != "rows":
            shutil.rmtree(os.path.join(state, part))
    log = run_incremental_clean(spark, os.path.join(odd, "{mtt_camiones.parquet}"), state)
    assert _rows(log.current()) == _rows(fleet.clean_log(fleet.read_raw(spark, odd)))


def _raw(unit, date, order, operation, system="motor", time=2):
    return (unit, "u", order, "task", date, "PM01", "T1", operation, time, 4, system)


# Made-up log rows, one list per arriving file.
BATCHES = [
    [_raw("HT1", "1/3/2023", 1, 1), _raw("HT1", "2/3/2023", 2, 1), _raw("ht1", "2/3/2023", 2, 1, "chasis"),
     _raw("HT2", None, 3, 1), _raw("HT2", None, 3, 1), _raw("HT2", "4/3/2023", 3, 1, None, None)],
    [_raw("h\u00edt9", "1/3/2023", 1, 1, "Cami\u00f3n"), _raw("Ht1", "01/03/2023", 1, 1), _raw("HT2", None, 3, 1),
     _raw("HT3", "5/3/2023", None, 1, "cabina"), _raw("HT3", "5/3/2023", 4, 1, "cabina", 0)],
    [],
    [_raw("HT1", "1/3/2023", 1, 1), _raw("HT1", "2/3/2023", 2, 1), _raw("HT3", "5/3/2023", None, 1, "chasis"),
     _raw("HT3", "6/3/2023", 4, 1, "Chas\u00eds"), _raw("HIT9", "1/3/2023", 1, 1)],
]


def _arrived(spark):
    return [spark.createDataFrame(rows, MAINTENANCE_RAW) for rows in BATCHES]


@pytest.mark.parametrize("largest_broadcast", [500_000, 0])
def test_incremental_clean_of_null_and_repeated_keys(spark, scratch, monkeypatch, largest_broadcast):
    monkeypatch.setattr(fleet_stream, "MAX_BROADCAST_ROWS", largest_broadcast)
    log = IncrementalCleanLog(spark, scratch)
    log.initialise()
    so_far = spark.createDataFrame([], MAINTENANCE_RAW)
    for batch_id, batch in enumerate(_arrived(spark)):
        log.process_batch(batch, batch_id)
        so_far = so_far.unionByName(batch)
        expected = fleet.clean_log(so_far)
        assert _rows(log.current()) == _rows(expected)
        assert _rows(log.time_by_system_result()) == _rows(fleet.time_by_system(expected))


def _stored_plans(log, monkeypatch):
    """Optimized plan of each table that ``log`` stores from now on."""
    plans, write = {}, log._write

    def noted(df, part, batch_id):
        plans[part] = df._jdf.queryExecution().optimizedPlan()
        write(df, part, batch_id)

    monkeypatch.setattr(log, "_write", noted)
    return plans


def test_keys_of_a_batch_are_counted_once(spark, scratch, monkeypatch):
    log = IncrementalCleanLog(spark, scratch)
    log.initialise()
    plans = _stored_plans(log, monkeypatch)
    log.process_batch(_arrived(spark)[0], 0)
    assert plans["keys"].nodeName() == "InMemoryRelation"


def test_systems_are_recoded_after_grouping_and_kept_rows_are_not_held_again(spark, scratch, monkeypatch):
    log = IncrementalCleanLog(spark, scratch)
    log.initialise()
    plans = _stored_plans(log, monkeypatch)
    log.process_batch(_arrived(spark)[0], 0)
    top = plans["deltas"].toString().splitlines()[0]
    assert top.startswith("Aggregate") and "RLIKE" in top
    assert "Join LeftAnti" in plans["rows"].toString()
