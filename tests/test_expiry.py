"""Timers over blocks of rows against one walk over all rows."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from streamkit.operators.expiry import decisive, expirations, expired, follow, summary
from tests import models


def _rows(rng, n, steady):
    time, rows, latest = 100, [], None
    for order in range(n):
        time += rng.choice([0, 1, 1, 2, 7]) if not steady else 1
        at = time - rng.choice([0, 0, 0, 3, 40]) if not steady else time
        rows.append((at, order, order == 0 or (not steady and rng.random() < 0.1), latest))
        latest = at if latest is None else max(at, latest)
    return rows


def test_maps_of_blocks_lead_to_the_same_timers():
    rng = random.Random(2)
    for case in range(300):
        rows = _rows(rng, 60, steady=case % 3 == 0)
        cuts = sorted(rng.sample(range(1, 60), 5))
        timer, got = None, []
        for a, b in zip([0, *cuts], [*cuts, 60]):
            got += expired((r[:3] for r in rows[a:b]), timer, 10)
            timer = follow(timer, sorted(summary(rows[a:b], 10), key=lambda m: m[0]))
        assert got == list(expired((r[:3] for r in rows), None, 10))


def _thinned(rows, cuts):
    # The rows as they come from batches that end at ``cuts``, in the middle of blocks of 40 rows.
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        part = rows[a:b]
        columns = [["s"] * len(part), [r[1] // 40 for r in part], *map(list, zip(*part))]
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                           ["key", "block", "time", "order", "clears", "latest"])
        yield from zip(*(c.to_pylist() for c in decisive(batch, 10).columns))


def test_rows_left_out_decide_nothing():
    rng = random.Random(4)
    for case in range(300):
        rows = [(t, o, c or rng.random() < case / 400, latest) for t, o, c, latest in _rows(rng, 120, steady=case % 5 == 0)]
        kept = list(_thinned(rows, sorted(rng.sample(range(1, 120), 3))))
        timer = None
        for block in range(3):
            whole, thin = rows[40 * block:40 * block + 40], [r[2:] for r in kept if r[1] == block]
            assert sorted(summary(thin, 10), key=str) == sorted(summary(whole, 10), key=str)
            assert list(expired((r[:3] for r in thin), timer, 10)) == list(expired((r[:3] for r in whole), timer, 10))
            timer = follow(timer, sorted(summary(whole, 10), key=lambda m: m[0]))


def test_few_rows_of_a_falling_sensor_are_walked():
    rows = [(i, i, i % 3 == 0, None) for i in range(40)]
    assert len(list(_thinned(rows, []))) < 10


def test_a_steady_sensor_is_spread(spark):
    # Made-up readings of one sensor that reports every second and never falls.
    n = 20_000
    rows = spark.range(n).select(F.lit("s").alias("key"), F.col("id").alias("order"), (F.col("id") + 5).alias("time"),
                                 (F.col("id") == 0).alias("clears"), F.when(F.col("id") > 0, F.col("id") + 4).alias("latest"))
    block = F.floor(F.col("order") / 1000)
    fired, left = expirations(rows, 10, block)
    want = [(a, d) for a, d in models.rising_alerts([(i, i + 5, 1.0) for i in range(n)], 10)]
    got = sorted((r["deadline"] - 10, r["deadline"]) for r in [*fired.collect(), *left.collect()])
    assert got == want
    assert rows.select(block).distinct().count() == 20
