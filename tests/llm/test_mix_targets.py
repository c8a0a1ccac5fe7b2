"""Sources reach the targets of a plain allocation, also with very long documents."""

from collections import defaultdict

import pytest

from opsframe.llm.mixing import draw_mix, mix_sources

SCHEMA = "doc_id long, source string, text string, copies string, extra int"


def plain_targets(sizes):
    """Share the total by weights 1, 2, 3 in turn; full sources stop at three times their size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[o] for o in names if o not in full) for s in names if s not in full}
        over = {s for s in share if share[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return share | {s: 3 * sizes[s] for s in full}
        full |= over


def test_targets_are_those_of_a_plain_allocation(spark):
    sizes = {"a": 900, "b": 20, "c": 300, "d": 5, None: 400, "": 70}
    rows = [(10 * i + k, s, "w " * (n // 5), "clash", 1) for i, (s, n) in enumerate(sizes.items()) for k in range(5)]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    expected, taken = plain_targets(sizes), defaultdict(int)
    source = {r[0]: r[1] for r in rows}
    for r in found:
        assert r.target == pytest.approx(expected[source[r.doc_id]])
        taken[source[r.doc_id]] += r.size * r.copies
    assert all(abs(taken[s] - expected[s]) <= sizes[s] / 5 for s in sizes)


@pytest.mark.parametrize("seed", range(6))
def test_a_very_long_document_does_not_end_the_filling(spark, seed):
    rows = [(i, "b", "w " * 10, "", 0) for i in range(500)] + [(999, "b", "w " * 5000, "", 0), (1000, "a", "w " * 1, "", 0)]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(1, 2), max_copies=3, seed=seed).where("source_size > 1").collect()
    assert abs(sum(r.size * r.copies for r in found) - found[0].target) <= 10


def test_other_columns_stay_and_empty_tables_give_empty_mixes(spark):
    rows = [(i, "b", "w w", f"own {i}", i) for i in range(9)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {(r.copies, r.extra) for r in draw_mix(docs).collect()} == {(f"own {i}", i) for i in range(9)}
    assert draw_mix(docs.limit(0)).count() == 0
