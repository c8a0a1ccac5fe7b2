"""Hard negatives and packed products against plain loops."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsframe.llm.hard_negatives import mine_hard_negatives, packed_scores

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


@pytest.mark.parametrize("size", [1, 300, 10**6, 10**8])
def test_packed_scores_are_exact(size):
    draw = random.Random(size)
    anchors, rows = ([[draw.randint(-size, size) for _ in range(9)] for _ in range(n)] for n in (4, 23))
    expected = [[sum(x * y for x, y in zip(a, r)) for r in rows] for a in anchors]
    assert packed_scores(np.array(anchors, float), np.array(rows, float)).tolist() == expected


def plain(rows):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("block_components", [40, 1 << 21])
def test_negatives_equal_plain_ones(spark, block_components):
    draw = random.Random(3)
    rows = [(i, draw.randrange(3), [draw.gauss(0.4, 1) for _ in range(6)], "x") for i in range(300)]
    rows += [(i, i % 2, [0.5] * 6, None) for i in range(300, 420)]  # many equal scores
    rows += [(500, None, [1.0] * 6, ""), (510, 1, None, ""), (520, 1, [1.0, None], ""), (530, 1, [float("nan")] * 6, ""),
             (540, 1, [float("inf")], ""), (550, 1, [], ""), (560, 2, [3.0, -1.0], ""), (570, 0, [1e5] * 6, "")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0,
                                block_components=block_components)
    assert {tuple(r) for r in found.collect()} == plain(rows)


def test_no_rows_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
