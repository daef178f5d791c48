"""The bucketed ordered scan against a brute-force per-key fold, with many small buckets."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamkit.operators.rolling import running_count
from streamkit.operators.scan import fixed_buckets, ordered_scan, range_buckets


def _brute(rows):
    out = {}
    state = {}
    for seq, key, val in sorted(rows):
        s = state.setdefault(key, {"n": 0, "mx": None, "sum": None, "prev": None, "first": True, "mb": None})
        before_max = s["mx"]
        s["n"] += 1
        if val is not None:
            s["mx"] = val if s["mx"] is None else max(s["mx"], val)
            s["sum"] = val if s["sum"] is None else s["sum"] + val
        out[seq] = (s["n"], s["mx"], s["sum"], None if s["first"] else s["prev"], before_max)
        s["prev"] = val
        s["first"] = False
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
                          st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=60),
       st.integers(1, 9))
def test_scan_matches_brute_force(spark, items, bucket_rows):
    seqs = random.Random(len(items)).sample(range(10 * len(items) + 10), len(items))
    rows = [(s, k, None if v is None else float(v)) for s, (k, v) in zip(seqs, items)]
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    b = range_buckets(df, "seq", bucket_rows)
    got = ordered_scan(df, ["k"], ["seq"], b,
                       running={"n": ("count", F.lit(1)), "mx": ("max", "v"), "sm": ("sum", "v")},
                       running_before={"mb": ("max", "v")}, lags={"prev": "v"}).collect()
    exp = _brute(rows)
    assert len(got) == len(rows)
    for r in got:
        n, mx, sm, prev, mb = exp[r.seq]
        assert (r.n, r.mx, r.prev, r.mb) == (n, mx, prev, mb)
        assert (r.sm is None and sm is None) or abs(r.sm - sm) < 1e-9


def test_global_scan_over_many_buckets(spark):
    rows = [(i * 3, 1000 - i if i % 7 else i) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, ts long")
    got = ordered_scan(df, [], ["seq"], fixed_buckets("seq", 10), running={"m": ("max", "ts")}).collect()
    best = {}
    m = None
    for s, t in rows:
        m = t if m is None else max(m, t)
        best[s] = m
    assert {r.seq: r.m for r in got} == best


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]), st.integers(0, 40),
                          st.one_of(st.none(), st.integers(-20, 20))), min_size=1, max_size=50),
       st.integers(1, 6))
def test_row_and_range_frames_match_brute_force(spark, items, bucket_rows):
    from streamkit.operators.over import over_range, over_rows

    rows = [(i, k, t, None if v is None else float(v)) for i, (k, t, v) in enumerate(items)]
    df = spark.createDataFrame(rows, "seq long, k string, ts long, v double")
    got_rows = {r.seq: (r.cnt, r.avg_v) for r in
                over_rows(df, "k", ["ts", "seq"], "v", 2, carry=["seq"], bucket_rows=bucket_rows).collect()}
    got_range = {r.seq: (r.cnt, r.avg_v) for r in
                 over_range(df, "k", "ts", "v", 2, bucket_rows=bucket_rows).collect()}
    for seq, k, t, _ in rows:
        same = sorted((x[2], x[0], x[3]) for x in rows if x[1] == k)
        pos = same.index((t, seq, rows[seq][3]))
        frame = [x[2] for x in same[max(0, pos - 2): pos + 1]]
        vals = [x for x in frame if x is not None]
        assert got_rows[seq][0] == len(frame)
        assert (got_rows[seq][1] is None and not vals) or abs(got_rows[seq][1] - sum(vals) / len(vals)) < 1e-9
        rng = [x[2] for x in same if t - 2 <= x[0] <= t]
        rvals = [x for x in rng if x is not None]
        assert got_range[seq][0] == len(rng)
        assert (got_range[seq][1] is None and not rvals) or abs(got_range[seq][1] - sum(rvals) / len(rvals)) < 1e-9


def test_row_frames_number_rows_across_buckets(spark):
    from streamkit.operators.over import over_rows

    rows = [(i, "hot" if i % 4 else "cold", i // 3, float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "seq long, k string, ts long, v double")
    got = {r.seq: r.n for r in over_rows(df, "k", ["ts", "seq"], "v", 2, carry=["seq"], bucket_rows=5,
                                         position="n").collect()}
    expected = {}
    for key in ("hot", "cold"):
        for n, r in enumerate(sorted((x for x in rows if x[1] == key), key=lambda x: (x[2], x[0])), start=1):
            expected[r[0]] = n
    assert got == expected


def test_one_outlier_leaves_buckets_even(spark):
    # Made-up times: seconds, and one in milliseconds.
    df = spark.range(8000).select(F.when(F.col("id") == 17, 1547690000000).otherwise(1547690000 + F.col("id")).alias("ts"))
    sizes = [r["count"] for r in df.groupBy(range_buckets(df, "ts", 1000).alias("b")).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1100


def test_large_tables_give_each_task_about_a_bucket(spark):
    """Rows that compress well would otherwise end up in few tasks."""
    rows = spark.range(20_000).selectExpr("id AS seq", "concat('s', id % 50) AS sensor", "1.0D AS temperature")
    counted = running_count(rows, ["sensor"], "seq", bucket_rows=1000).withColumn("task", F.spark_partition_id())
    per_task = [r["count"] for r in counted.groupBy("task").count().collect()]
    assert sum(per_task) == 20_000 and max(per_task) <= 3000
    assert counted.where("cnt <> floor(seq / 50) + 1").count() == 0
