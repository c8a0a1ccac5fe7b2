"""Duplicate handling and the cleaning job on small hand-built logs."""

import datetime

from pyspark.sql import functions as F

from opsframe.operators.cleaning import (
    dedupe_keep_first, find_duplicate_keys, purge_duplicate_keys, update_where,
)
from opsframe.plans import fleet, hospital
from opsframe.sources.schemas import MAINTENANCE_RAW

D1, D2 = datetime.date(2023, 3, 1), datetime.date(2023, 3, 2)
KEYED = [  # row, equipo, fecha, numero_otm, operacion
    (1, "A1", D1, 1, 10), (2, "A1", D1, 1, 10), (3, "a1", D1, 1, 10),
    (4, "A1", D1, 1, 20), (5, "B2", D2, None, 10), (6, "B2", D2, None, 10),
]
KEY = ["equipo", "fecha", "numero_otm", "operacion"]


def _keyed(spark):
    return spark.createDataFrame(KEYED, "row int, equipo string, fecha date, numero_otm long, operacion int")


def test_find_duplicate_keys(spark):
    got = find_duplicate_keys(_keyed(spark), KEY, ci_keys=["equipo"]).collect()
    assert sorted(r.copies for r in got) == [2, 3]
    assert {r.equipo for r in got} == {"A1", "B2"}


def test_purge_removes_every_copy_and_keeps_null_keys(spark):
    got = purge_duplicate_keys(_keyed(spark), KEY, ci_keys=["equipo"])
    assert sorted(r.row for r in got.collect()) == [4, 5, 6]
    again = purge_duplicate_keys(got, KEY, ci_keys=["equipo"])
    assert sorted(r.row for r in again.collect()) == [4, 5, 6]


def test_keep_first_keeps_one_per_key(spark):
    got = dedupe_keep_first(_keyed(spark), KEY, ["row"], ci_keys=["equipo"])
    assert sorted(r.row for r in got.collect()) == [1, 4, 5, 6]


def test_update_where_leaves_rows_without_a_true_condition(spark):
    got = update_where(_keyed(spark), "operacion", F.lit(0), F.col("numero_otm") == 1)
    assert [r.operacion for r in got.orderBy("row").collect()] == [0, 0, 0, 0, 10, 10]


def _raw_log(spark, rows_):
    return spark.createDataFrame(rows_, MAINTENANCE_RAW)


def _op(unit, fecha, otm, op, time=5, hours=10, system="CHASIS", who="VILCA", glosa="TASK"):
    return (unit, "LOC", otm, glosa, fecha, "CORRECTIVA", who, op, time, hours, system)


def test_clean_log_is_idempotent(spark):
    raw = _raw_log(spark, [
        _op("HT1", "05/03/2023", 1, 10), _op("ht1 ", "5/ 3/ 2023", 1, 10),
        _op("HT1", "5/3/2023", 1, 10), _op("HT1", "5/3/2023", 1, 20, system="chasís"),
        _op("HT2", "N/A", 2, 10, time=0, system="Camión 793F"),
        _op("HT2", "N/A", 2, 10, system=None),
    ])
    once = fleet.clean_log(raw)
    twice = fleet.clean_log(once)
    a = sorted(map(tuple, once.collect()), key=str)
    assert a == sorted(map(tuple, twice.collect()), key=str)
    assert len(a) == 4  # two HT1 copies of (1, 10) are both removed; NULL dates stay
    systems = sorted((r.denominacion_sistema or "") for r in once.collect())
    assert systems == ["", "CAMION", "CHASIS", "CHASIS"]


def test_null_system_share(spark):
    raw = _raw_log(spark, [_op("U", "1/1/2023", i, 10, system=s)
                           for i, s in enumerate(["X", "X", "X", None])])
    got = {r.denominacion_sistema: (r.operations, r.operations_pct)
           for r in fleet.system_frequency(fleet.clean_log(raw)).collect()}
    assert got == {"X": (3, 75.0), None: (0, 0.0)}


def test_top_tasks_ties_go_to_smaller_description(spark):
    raw = _raw_log(spark, [_op("U", "1/1/2023", i, 10, glosa=f"T{i:02d}") for i in range(11)])
    got = [r.glosa for r in fleet.top_tasks(fleet.clean_log(raw)).collect()]
    assert got == [f"T{i:02d}" for i in range(10)]


def test_busiest_technician_is_the_default(spark):
    raw = _raw_log(spark, [_op("U", "1/1/2023", 1, 10, time=9, who="ROJAS", glosa="A"),
                           _op("U", "2/1/2023", 2, 10, time=2, who="vilca", glosa="A"),
                           _op("U", "3/1/2023", 3, 10, time=2, who="VILCA", glosa="a")])
    got = fleet.technician_repeats(fleet.clean_log(raw)).collect()
    assert [(r.responsable, r.occurrence) for r in got] == [("ROJAS", 1)]
    got = fleet.technician_repeats(fleet.clean_log(raw), "Vilca").orderBy("fecha").collect()
    assert [(r.responsable, r.occurrence) for r in got] == [("vilca", 1), ("VILCA", 2)]


def test_repeated_patient_counts_twice(spark):
    p = spark.createDataFrame([("P1", "a", 30, "2025-01-01", "2025-01-03", "ICU", 80),
                               ("P1", "a", 30, "2025-02-01", "2025-02-03", "icu", 90)],
                              "patient_id string, name string, age int, arrival_date string, "
                              "departure_date string, service string, satisfaction int")
    assert hospital.patient_summary(hospital.clean_patients(p)).first().patients == 2
    assert [r.patients for r in hospital.patients_by_service(hospital.clean_patients(p)).collect()] == [2]


def test_week_with_unknown_attendance(spark):
    ss = spark.createDataFrame([(1, "S1", "icu", None), (1, "S2", "icu", None),
                                (2, "S1", "icu", 0), (3, "S1", "icu", 1)],
                               "week int, staff_id string, service string, present int")
    sw = spark.createDataFrame([(w, 1, "icu", 5, 6, 5, 1, 80, 70, "none") for w in (1, 2, 3)],
                               "week int, month int, service string, available_beds int, "
                               "patients_request int, patients_admitted int, patients_refused int, "
                               "patient_satisfaction int, staff_morale int, event string")
    assert hospital.unstaffed_week_count(ss).first().unstaffed_weeks == 1
    assert sorted(r.week for r in hospital.unstaffed_week_events(sw, ss).collect()) == [1, 2]
    assert [r.unstaffed_weeks for r in hospital.unstaffed_by_service_event(sw, ss).collect()] == [2]
