"""Reports on gaps, streaks and returns, with rows worked out by hand."""

import datetime
from types import SimpleNamespace

import pytest

from opsframe.plans import fleet, hospital
from opsframe.session import storage_root


def test_unit_downtime_gaps(spark):
    rows = [("ht1", 3), ("HT1", 3), ("HT1", 5), ("HT1", 12), ("HT2", 1), ("HT2", None), (None, 4), (None, 6)]
    log = spark.createDataFrame([(u, d and datetime.date(2023, 3, d)) for u, d in rows], "equipo string, fecha date")
    found = {(r.equipo, r.fecha.day): (r.previous_date and r.previous_date.day, r.gap_days, r.avg_gap_days)
             for r in fleet.unit_downtime_gaps(log).collect()}
    assert found == {("HT1", 3): (None, None, 4.5), ("HT1", 5): (3, 2, 4.5), ("HT1", 12): (5, 7, 4.5),
                     ("HT2", 1): (None, None, None), (None, 4): (None, None, 2.0), (None, 6): (4, 2, 2.0)}


def test_absence_streaks(spark):
    rows = [("a", 3, 0), ("a", 5, 0), ("a", 5, 0), ("a", 6, 1), ("a", 7, 0), ("b", 1, 1), ("b", 2, None), ("c", 1, 0),
            ("c", 1, 1), ("c", 2, 0), ("c", 3, None), ("c", 4, 0)]
    found = hospital.absence_streaks(spark.createDataFrame(rows, "staff_id string, week int, present int")).collect()
    assert sorted(map(tuple, found)) == [("a", 4, 3, 2, 3, 5), ("b", 2, 0, 0, None, None), ("c", 4, 2, 1, 2, 2)]


def test_repairs_that_come_back(spark):
    # Unit, day counted from 1 March, technician, system.
    rows = [("HT1", 1, "ANA", "chasís"), ("ht1", 1, "BEA", "CHASIS"), ("HT1", 20, "ana", "CHASIS"), ("HT1", 61, "ANA", "CHASIS"),
            ("HT2", 2, None, "CHASIS"), ("HT2", None, "BEA", "CHASIS"), ("HT2", 2, "BEA", None)]
    start = datetime.date(2023, 2, 28)
    log = spark.createDataFrame([(u, d and start + datetime.timedelta(d), t, s) for u, d, t, s in rows],
                                "equipo string, fecha date, responsable string, denominacion_sistema string")
    found = {tuple(r) for r in fleet.returns_by_contract(log).collect()}
    assert found == {("CHASIS", "Permanent Staff", 1, 3, 1, 33.33), ("CHASIS", "Temporary", 1, 1, 1, 100.0)}


def test_busiest_unit_of_each_system(spark):
    rows = [("A", "CABINA", 20), ("a", "cabina", 10), ("B", "CABINA", 10), ("C", "CABINA", None), ("C", None, None),
            ("D", "TOLVA", 5), ("B", "TOLVA", 5)]
    log = spark.createDataFrame(rows, "equipo string, denominacion_sistema string, tiempo_reparacion int")
    found = {tuple(r) for r in fleet.system_unit_concentration(log).collect()}
    assert found == {("CABINA", 3, 40, "A", 30, 75.0), (None, 1, None, None, None, None), ("TOLVA", 2, 10, "B", 5, 50.0)}


def test_readmissions(spark):
    rows = [("p", "ICU", 1, 5), ("p", "icu", 1, 5), ("p", "surgery", 5, 6), ("p", "surgery", 30, 31), ("q", "ICU", 1, 2),
            ("q", "ICU", 33, 34), ("q", None, 40, None), ("r", None, 9, 8), ("r", None, 9, 9)]
    start = datetime.date(2024, 12, 31)
    stays = spark.createDataFrame([(i, s, start + datetime.timedelta(a), d and start + datetime.timedelta(d)) for i, s, a, d in rows],
                                  "patient_id string, service string, arrival_date date, departure_date date")
    found = {tuple(r) for r in hospital.readmissions(stays).collect()}
    assert found == {("ICU", 3, 1, 33.33), ("surgery", 2, 1, 50.0), (None, 1, 0, 0.0)}


def test_beds_taken_in_the_last_week_of_the_year(spark):
    stays = spark.createDataFrame([("icu", datetime.date(2024, 12, 29), datetime.date(2025, 1, 2))],
                                  "service string, arrival_date date, departure_date date")
    weeks = spark.createDataFrame([(53, "ICU", 2), (1, "ICU", 1)], "week int, service string, available_beds int")
    found = {tuple(r) for r in hospital.service_week_occupancy(stays, weeks).collect()}
    # 2024 is a leap year, so its week 53 has two days.
    assert found == {("icu", 2024, 52, 1, 1, None, None), ("icu", 2024, 53, 2, 1, 2, 50.0), ("icu", 2025, 1, 1, 1, 1, 14.29)}


def test_refusals_against_demand(spark):
    weeks = spark.createDataFrame([(1, "ICU", 5, 10, 1, 50), (2, "icu", 5, 20, 4, None), (3, "ICU", 5, 30, 9, None)],
                                  "week int, service string, available_beds int, patients_request int, patients_refused int, staff_morale int")
    shifts = spark.createDataFrame([(1, "ICU", 1), (2, "ICU", 0), (3, "ICU", None)], "week int, service string, present int")
    assert [tuple(r) for r in hospital.refusal_drivers(weeks, shifts).collect()] == [("ICU", 3, 1.0, None, 1.0, None)]


def test_cluster_sessions_must_name_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage_root(session)
