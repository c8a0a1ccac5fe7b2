"""Approximate aggregates stay within their stated error of the exact answers."""

import math
import os

from pyspark.sql import functions as F

from opsframe.functions.text import ci
from opsframe.plans import fleet, hospital


def test_unit_estimate_within_five_percent(spark, data_root):
    c = fleet.clean_log(fleet.read_raw(spark, os.path.join(data_root, "odd")))
    exact = fleet.unit_count(c).first().units
    estimate = fleet.approx_unit_count(c).first().units_estimate
    assert abs(estimate - exact) <= 0.05 * exact


def _rank_ok(values, got, q):
    n = len(values)
    target, slack = math.ceil(q * n), math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_repair_time_quantiles_rank_error(spark, data_root):
    c = fleet.clean_log(fleet.read_raw(spark, os.path.join(data_root, "odd")))
    got = {r.denominacion_sistema: r for r in fleet.approx_repair_time_quantiles(c).collect()}
    exact = (c.where(F.col("tiempo_reparacion").isNotNull())
             .groupBy(ci("denominacion_sistema").alias("k"))
             .agg(F.min("denominacion_sistema").alias("s"),
                  F.sort_array(F.collect_list("tiempo_reparacion")).alias("v")).collect())
    assert len(got) == len(exact)
    for row in exact:
        r = got[row.s]
        assert r.n == len(row.v)
        assert _rank_ok(row.v, r.p50, 0.5) and _rank_ok(row.v, r.p90, 0.9)


def test_stay_quantiles_rank_error(spark, data_root):
    p = hospital.clean_patients(hospital.read_patients(spark, os.path.join(data_root, "odd")))
    got = {r.service: r for r in hospital.approx_stay_quantiles(p).collect()}
    stays = F.datediff("departure_date", "arrival_date")
    exact = (p.where(stays.isNotNull()).groupBy(ci("service").alias("k"))
             .agg(F.min("service").alias("s"), F.sort_array(F.collect_list(stays)).alias("v")).collect())
    assert len(got) == len(exact)
    for row in exact:
        assert got[row.s].n == len(row.v)
        assert _rank_ok(row.v, got[row.s].p50, 0.5) and _rank_ok(row.v, got[row.s].p90, 0.9)


def test_distinct_patients_within_five_percent(spark, data_root):
    raw = hospital.read_patients(spark, os.path.join(data_root, "odd"))
    got = {r.service: r.patients_estimate for r in hospital.approx_distinct_patients(raw).collect()}
    exact = raw.groupBy(ci("service").alias("k")).agg(
        F.min("service").alias("s"), F.count_distinct("patient_id").alias("n")).collect()
    assert len(got) == len(exact)
    for row in exact:
        assert abs(got[row.s] - row.n) <= 0.05 * row.n
