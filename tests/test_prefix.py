import random

import pytest

from pyspark.sql import functions as F

from ordertide.operators.prefix import arrival_number, running, with_order_buckets


def _brute(rows, key_of, agg, inclusive):
    out = {}
    state = {}
    for seq, k, v in sorted(rows, key=lambda r: r[0]):
        key = key_of(k)
        prev = state.get(key, [])
        seen = prev + [v] if inclusive else prev
        vals = [x for x in seen if x is not None]
        out[seq] = (sum(vals) if agg == "sum" else max(vals)) if vals else None
        state[key] = prev + [v]
    return out


@pytest.mark.parametrize("agg", ["sum", "max"])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keyed", [True, False])
def test_running_matches_brute_force_across_buckets(spark, agg, inclusive, keyed):
    rnd = random.Random(7)
    # A hot key holding a third of the rows, nulls in keys and values, gaps in seq.
    rows = []
    seq = 0
    for _ in range(900):
        seq += rnd.choice([1, 1, 2, 50])
        k = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", None])
        v = None if rnd.random() < 0.1 else rnd.randint(-5, 20)
        rows.append((seq, k, v))
    df = spark.createDataFrame(rows, "seq bigint, k string, v bigint")
    keys = ["k"] if keyed else []
    got = running(df, {"r": "v"}, "seq", keys, agg, inclusive, rows_per_bucket=37)
    got = {r.seq: r.r for r in got.collect()}
    want = _brute(rows, (lambda k: k) if keyed else (lambda k: None), agg, inclusive)
    assert got == want


def test_arrival_number_per_key(spark):
    rows = [(i, "x" if i % 3 else "y", 0) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v bigint")
    got = {r.seq: r.n for r in arrival_number(df, "seq", "n", ["k"], rows_per_bucket=10).collect()}
    counts = {}
    for s, k, _ in rows:
        counts[k] = counts.get(k, 0) + 1
        assert got[s] == counts[k]


def test_an_outlier_does_not_fill_a_bucket(spark):
    df = spark.range(100_000).union(spark.createDataFrame([(10**15,), (None,)], "id long"))
    sizes = [r["count"] for r in with_order_buckets(df, "id", rows_per_bucket=1000).groupBy("_bucket").count().collect()]
    assert len(sizes) > 80
    assert max(sizes) < 3000


def test_equal_order_values_share_a_bucket(spark):
    df = spark.range(10_000).select((F.col("id") % 50).alias("seq"))
    rows = with_order_buckets(df, "seq", rows_per_bucket=500).distinct().groupBy("seq").count()
    assert rows.where("count > 1").count() == 0
