"""Scalar behaviour: date parsing, exact rounding, collation and recoding."""

import datetime

from pyspark.sql import functions as F

from opsframe.functions import (
    ci, contains_ci, equals_ci, exact_mean, exact_pct, exact_ratio, parse_date_dmy, parse_date_ymd,
)
from opsframe.operators.cleaning import recode_first_match
from opsframe.operators.grouping import group_ci, rows
from opsframe.plans.fleet import SYSTEM_RULES, contract_label


def _one(spark, rows_, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows_, schema).select(expr).collect()]


def test_day_month_year_dates(spark):
    texts = ["05/03/2021", "5/ 3/ 2021", "05/03/2021 ", "31/02/2021", "", None, "5/ 3/ 21",
             "2021-07-14", "N/A", "29/02/2024"]
    got = _one(spark, [(t,) for t in texts], "s string", parse_date_dmy("s"))
    d = datetime.date
    assert got == [d(2021, 3, 5)] * 3 + [None] * 6 + [d(2024, 2, 29)]


def test_year_month_day_dates(spark):
    texts = ["2025-03-07", "2025-3-7", "2025-02-30", "31/12/2025", "", None, "2025-3-7 "]
    got = _one(spark, [(t,) for t in texts], "s string", parse_date_ymd("s"))
    assert got == [datetime.date(2025, 3, 7)] * 2 + [None] * 5


def test_percentages_round_half_away_from_zero(spark):
    got = _one(spark, [(23, 160), (201, 20000), (1, 8), (-1, 8)], "n long, d long",
               exact_pct("n", "d", 2))
    assert got == [14.38, 1.01, 12.5, -12.5]


def test_crew_size_examples(spark):
    got = _one(spark, [(5, 2), (7, 2), (1, 3), (4, 0), (None, 3), (3, None)], "n int, d int",
               exact_ratio("n", "d", 0))
    assert got == [3, 4, 0, None, None, None]


def test_mean_has_four_places(spark):
    got = _one(spark, [(7959, 100), (2, 3), (0, 0)], "s long, n long", exact_mean("s", "n"))
    assert got == [79.59, 0.6667, None]


def test_two_step_rounding_keeps_the_factor(spark):
    # demands 9 and 10 with 10 beds: mean 9.5 rounds to 10, 10/10 = 1.00
    avg = _one(spark, [(19, 2)], "s long, n long", exact_ratio("s", "n", 0))[0]
    factor = _one(spark, [(avg, 10)], "a long, b long", exact_ratio("a", "b", 2))[0]
    assert (avg, factor) == (10, 1.0)


def test_recoding_rule_order_and_reach(spark):
    names = ["CHASIS CAMION", "plataforma cabina", "camisa", "chasís", "TOLVA", None, "Barra link",
             "Cabina operador"]
    got = _one(spark, [(n,) for n in names], "s string", recode_first_match("s", SYSTEM_RULES))
    assert got == ["CAMION", "PLATAFORMA", "CAMION", "CHASIS", "TOLVA", None,
                   "BARRA LINK INFERIOR", "SISTEMA CABINA"]


def test_collated_group_shows_smallest_spelling(spark):
    df = spark.createDataFrame([("Á",), ("a",), ("A",), ("a ",), (None,)], "k string")
    got = sorted(group_ci(df, ["k"], {"n": rows()}).collect(), key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.n) for r in got] == [("A", 3), ("a ", 1), (None, 1)]


def test_collated_predicates(spark):
    df = spark.createDataFrame([("Camión 793F",), ("camion 830E",), ("CHASIS",), (None,)], "s string")
    assert df.where(contains_ci("s", "cami")).count() == 2
    assert df.where(equals_ci("s", "CAMION 830e")).count() == 1
    assert df.where(ci("s") == "chasis").count() == 1


def test_contract_labels(spark):
    got = _one(spark, [(0,), (30,), (31,), (None,)], "s int", contract_label(F.col("s")))
    assert got == ["Temporary", "Temporary", "Permanent Staff", None]


def _half_away(fr, scale):
    from fractions import Fraction
    q = abs(fr) * 10 ** scale
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    return (whole if fr >= 0 else -whole) / 10 ** scale


def test_large_operands_take_the_exact_wide_path(spark):
    from fractions import Fraction
    pairs = [(10 ** 17 + 5, 2 * 10 ** 17 - 1), (-(10 ** 18), 3), (9 * 10 ** 18, 7 * 10 ** 18 + 1),
             (123456789012345678, 1000), (5, 10 ** 18)]
    got = _one(spark, pairs, "n long, d long", exact_pct("n", "d", 2))
    assert got == [_half_away(Fraction(100 * n, d), 2) for n, d in pairs]


def test_ascii_fast_path_agrees_with_the_collation(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from opsframe.functions.text import CI_AI

    texts = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), max_size=12)

    @settings(max_examples=40, deadline=None)
    @given(st.lists(texts, min_size=1, max_size=30), texts.filter(bool))
    def check(values, fragment):
        df = spark.createDataFrame([(v,) for v in values], "s string")
        got = df.select(contains_ci("s", fragment).alias("fast"),
                        F.contains(F.collate("s", CI_AI), F.lit(fragment)).alias("icu"),
                        equals_ci("s", fragment).alias("fast_eq"),
                        (F.collate("s", CI_AI) == F.collate(F.lit(fragment), CI_AI)).alias("icu_eq"))
        assert all(r.fast == r.icu and r.fast_eq == r.icu_eq for r in got.collect())

    check()


def test_each_group_shows_its_own_smallest_spelling(spark):
    df = spark.createDataFrame([("ICU", 1), ("icu", 1), ("icu", 2)], "service string, week int")
    got = group_ci(df, ["service"], {"n": rows()}, plain_keys=["week"]).collect()
    assert sorted(map(tuple, got)) == [("ICU", 1, 2), ("icu", 2, 1)]
