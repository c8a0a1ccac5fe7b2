"""Size-checked joins and the duplicate purge on a log with one hot key."""

import collections
import datetime

from opsframe.operators.cleaning import purge_duplicate_keys
from opsframe.operators.joins import sized_join

D = datetime.date(2023, 5, 1)
KEY = ["equipo", "fecha", "numero_otm", "operacion"]


def _hot_log(spark):
    # A third of the rows share one key; spellings of the unit vary in case.
    rows = [(i, "HT01" if i % 2 else "ht01", D, 7, 10) for i in range(3000)]
    rows += [(3000 + i, f"U{i % 50}", D, i, 20) for i in range(6000)]
    rows += [(9000 + i, "U1", None, 1, 20) for i in range(5)]  # NULL date: never a repeat
    rows += [(9005, "U2", D, 5, 30), (9006, "u2", D, 5, 30)]
    return rows, spark.createDataFrame(
        rows, "row int, equipo string, fecha date, numero_otm long, operacion int")


def _brute_purge(rows):
    def key(r):
        return (r[1].lower(), r[2], r[3], r[4])
    counts = collections.Counter(key(r) for r in rows if None not in r[1:5])
    return sorted(r[0] for r in rows if None in r[1:5] or counts[key(r)] == 1)


def test_purge_with_hot_key_matches_brute_force(spark):
    rows, df = _hot_log(spark)
    got = sorted(r.row for r in purge_duplicate_keys(df, KEY, ci_keys=["equipo"]).collect())
    assert got == _brute_purge(rows)


def test_sized_join_same_rows_broadcast_or_shuffled(spark):
    _, df = _hot_log(spark)
    small = df.select("numero_otm").distinct().where("numero_otm < 100")
    plans = {}
    results = {}
    for bound in (1_000_000, 0):
        joined = sized_join(df, small, ["numero_otm"], "left_semi", max_broadcast_rows=bound)
        results[bound] = sorted(r.row for r in joined.collect())
        plans[bound] = joined._jdf.queryExecution().analyzed().toString()
    assert results[1_000_000] == results[0]
    assert len(results[0]) == 3000 + 100 + 5 + 2
    # The broadcast hint is added only when the side is within the bound.
    assert "strategy=broadcast" in plans[1_000_000]
    assert "strategy=broadcast" not in plans[0]
