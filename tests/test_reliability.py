"""Reliability, wording, bed and event reports on rows worked out by hand or by plain search."""

import datetime
import itertools
import os
import random

import pytest

from opsframe.plans import beds_and_events
from opsframe.plans.task_wordings import task_wordings

LOG = ("equipo string, denominacion_sistema string, fecha date, glosa string, tiempo_reparacion int, horas_hombre int, "
       "numero_otm long, operacion int, responsable string")


def log(spark, rows):
    """Rows of unit, system, day counted from 1 March, task and time."""
    start = datetime.date(2023, 2, 28)
    return spark.createDataFrame([(u, s, d and start + datetime.timedelta(d), g, t, t, 1, 10, None) for u, s, d, g, t in rows], LOG)


def test_wordings_of_one_task(spark):
    # Invented descriptions with the same note after each.
    note = ". Se detecta desgaste anormal; se retira componente"
    same = ["CAMBIO DE RADIADOR", "cambio  de radiador.", "Cambio de: Radiador S/N AB12-9", "CAMBIO RADIADOR s/n XYZ", "CAMBIO DE RADIADOR"]
    rows = same + ["REPARACION DE RADIADOR", "CAMBIO DE BOMBA DE AGUA", *[x + note for x in (same[0], "REPARACION DE RADIADOR", "CAMBIO DE BOMBA DE AGUA")], None, "--", ""]
    found = {r.glosa: r for r in task_wordings(log(spark, [("U", "A", 1, g, 2) for g in rows])).collect()}
    assert len(found) == 11 and {found[g].task for g in same} == {"CAMBIO DE RADIADOR"}
    assert found["CAMBIO DE RADIADOR"].operations == 2 and found["CAMBIO DE RADIADOR"].total_time == 4
    assert len({r.task for r in found.values()}) == 7
    assert all(found[r.task].task == r.task for r in found.values())


def weekly(spark, rows):
    return spark.createDataFrame(rows, "week int, service string, available_beds int, patients_request int, patients_refused int, staff_morale int, event string")


def test_no_other_transfer_of_beds_turns_fewer_away(spark):
    draw = random.Random(4)
    for _ in range(4):
        rows = [(w, s, draw.randint(-1, 4), draw.randint(0, 9), 0, 0, None) for w in range(3) for s in ("a", "b", "c")]
        weeks = {s: [(r[2], r[3]) for r in rows if r[1] == s] for s in "abc"}
        give = {s: max(0, min(b for b, _ in weeks[s])) for s in weeks}

        def refused(moves):
            return sum(max(0, q - b - m) for s, m in zip("abc", moves) for b, q in weeks[s])
        best = min(refused(m) for m in itertools.product(range(-4, 13), repeat=3) if sum(m) == 0 and all(-x <= give[s] for s, x in zip("abc", m)))
        found = sorted(beds_and_events.bed_transfer(weekly(spark, rows + rows[:1])).collect())
        moves = [r.beds_moved for r in found]
        assert sum(moves) == 0 and {r.total_after for r in found} == {best} == {refused(moves)}
        assert sum(r.refused_now for r in found) == refused((0, 0, 0))
        for i, j in itertools.permutations(range(3), 2):
            if moves[i] > 0 > moves[j]:
                assert refused([m - (k == i) + (k == j) for k, m in enumerate(moves)]) > best


def test_effect_of_events(spark):
    rows = [(1, "ICU", 1, 10, 0, 5, "none"), (2, "icu", 1, 12, 0, None, "None"), (3, "ICU", 1, 20, 0, 5, "flu"), (3, "new", 1, 99, 0, 5, "Flu"), (4, "ICU", 1, 7, 0, 5, None)]
    found = {(r.event, r.measure): r for r in beds_and_events.event_effect(weekly(spark, rows + rows[:1]), draws=200).collect()}
    assert {k: (r.service_weeks, r.effect) for k, r in found.items()} == {
        ("Flu", "patients_request"): (1, 9.0), ("Flu", "patients_refused"): (1, 0.0), ("Flu", "staff_morale"): (1, 0.0)}
    assert (found["Flu", "patients_request"].effect_low, found["Flu", "patients_request"].effect_high) == (8.0, 10.0)
