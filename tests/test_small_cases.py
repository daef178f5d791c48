"""Operators on small inputs built here, with results worked out by hand.

The base sample is 13 sensor readings as (arrival, sensor, time offset,
temperature); times are offsets from 1547718000, which every window size
used here divides.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamkit.operators.alerts import jump_alerts, rising_alerts
from streamkit.operators.count_windows import sliding_count_mean, sliding_rows_full, tumbling_rows
from streamkit.operators.lateness import coldest_firings
from streamkit.operators.over import over_range, over_rows, over_unbounded
from streamkit.operators.routing import high_low_selector, route_labels, side_output_tag
from streamkit.operators.watermark import classify_lateness
from streamkit.operators.udfs import mean_of, split_lateral
from streamkit.operators.words import word_count
from streamkit.sinks.table import upsert_rows

BASE = 1547718000
SAMPLE = [
    (1, "sensor_1", 181, 14.8), (2, "sensor_2", 182, 30.0), (3, "sensor_3", 183, 21.1),
    (4, "sensor_4", 184, 23.6), (5, "sensor_1", 189, 18.8), (6, "sensor_3", 191, 11.5),
    (7, "sensor_4", 192, 22.8), (8, "sensor_1", 193, 12.8), (9, "sensor_1", 194, 12.6),
    (10, "sensor_1", 195, 11.1), (11, "sensor_1", 196, 11.4), (12, "sensor_1", 198, 11.1),
    (13, "sensor_1", 197, 11.9),
]


@pytest.fixture(scope="module")
def sample(spark):
    rows = [(s, k, BASE + t, v) for s, k, t, v in SAMPLE]
    return spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temperature double")


def test_filter_prefix_and_routes(sample):
    assert sample.filter(F.col("sensor_id").startswith("sensor_1")).count() == 8
    routed = route_labels(sample, high_low_selector("temperature", 16.0))
    high = sorted(r.seq for r in routed.filter(F.col("route") == "High").collect())
    assert high == [2, 3, 4, 5, 7]
    main = sample.filter(side_output_tag("temperature", 15.0) == "main").count()
    assert main == 5


def test_boundaries_of_routes(spark):
    df = spark.createDataFrame([(16.0,), (15.0,)], "temperature double")
    got = df.select(F.explode(high_low_selector("temperature", 16.0)).alias("r"),
                    side_output_tag("temperature", 15.0).alias("o")).collect()
    assert [(r.r, r.o) for r in got] == [("Low", "main"), ("Low", "main")]


def test_group_count_avg(sample):
    mean = mean_of("temperature")
    got = {r.sensor_id: (r.n, r.m) for r in sample.groupBy("sensor_id")
           .agg(F.count("ts").alias("n"), mean.aggregate().alias("m")).collect()}
    assert got["sensor_1"][0] == 8 and got["sensor_1"][1] == pytest.approx(13.0625)
    assert got["sensor_2"] == (1, 30.0)
    assert got["sensor_3"][1] == pytest.approx(16.3) and got["sensor_4"][1] == pytest.approx(23.2)


def test_tumbling_min_by_and_max(sample):
    c = classify_lateness(sample, 15, 2, 60, bucket_rows=4)
    fired = coldest_firings(c, "sensor_id", "seq", "ts", "temperature", bucket_rows=4)
    first = {(r.sensor_id, r.window_end - BASE): (r.ts - BASE, r.temperature)
             for r in fired.filter(F.col("fired_by") == -1).collect()}
    assert len(first) == 5
    assert first[("sensor_1", 195)] == (194, 12.6)
    assert first[("sensor_1", 210)] == (195, 11.1)


def test_count_windows(sample, spark):
    got = {(r.sensor_id, r.n): r.avg_temperature
           for r in sliding_count_mean(sample, "sensor_id", "seq", "temperature", 10, 2, bucket_rows=3).collect()}
    s1 = [got[("sensor_1", n)] for n in (2, 4, 6, 8)]
    assert s1 == pytest.approx([16.8, 14.75, 13.583333, 13.0625], abs=1e-6)
    assert got[("sensor_3", 2)] == pytest.approx(16.3) and got[("sensor_4", 2)] == pytest.approx(23.2)
    assert len(got) == 6
    rows = spark.createDataFrame([("k", i, float(i)) for i in range(1, 24)], "sensor_id string, seq long, temperature double")
    assert sorted(r.g for r in tumbling_rows(rows, "sensor_id", "seq", "temperature", 10).collect()) == [1, 2]
    assert sorted(r.n for r in sliding_rows_full(rows, "sensor_id", "seq", "temperature", 10, 5).collect()) == [10, 15, 20]


def test_over_windows(sample):
    d = over_range(sample, "sensor_id", "ts", "temperature", 2, round_places=1, bucket_rows=3)
    s1 = [(r.cnt, r.avg_temperature) for r in d.filter(F.col("sensor_id") == "sensor_1").orderBy("ts").collect()]
    assert [c for c, _ in s1] == [1, 1, 1, 2, 3, 3, 3, 3]
    assert [a for _, a in s1] == [14.8, 18.8, 12.8, 12.7, 12.2, 11.7, 11.5, 11.5]
    rows = over_rows(sample, "sensor_id", ["ts", "seq"], "temperature", 2, carry=["seq", "ts"], bucket_rows=3)
    assert rows.count() == 13
    last = rows.filter(F.col("seq") == 12).first()
    assert last.cnt == 3 and last.avg_temperature == pytest.approx((11.4 + 11.9 + 11.1) / 3)
    cum = over_unbounded(sample, "sensor_id", "ts", "temperature", bucket_rows=3)
    assert cum.filter(F.col("seq") == 12).first().cnt == 8


def test_jump_alert_threshold(sample, spark):
    assert jump_alerts(sample, "sensor_id", "seq", "temperature", 10.0).count() == 0
    five = {(r.sensor_id, r.previous, r.current) for r in jump_alerts(sample, "sensor_id", "seq", "temperature", 5.0).collect()}
    assert five == {("sensor_1", 18.8, 12.8), ("sensor_3", 21.1, 11.5)}
    exact = spark.createDataFrame([("k", 1, 10.0), ("k", 2, 20.0)], "sensor_id string, seq long, temperature double")
    assert jump_alerts(exact, "sensor_id", "seq", "temperature", 10.0).count() == 1


def test_rising_alert_example(spark):
    rows = [("k", i, t, v) for i, (t, v) in enumerate([(0, 1.0), (1, 1.0), (5, 2.0), (12, 3.0), (20, 2.0), (21, 2.0)])]
    df = spark.createDataFrame(rows, "sensor_id string, seq long, ts long, temperature double")
    got = sorted((r.armed_at, r.fired_at) for r in rising_alerts(df, "sensor_id", "seq", "ts", "temperature", 10).collect())
    assert got == [(1, 11), (21, 31)]


def test_lateness_classes(spark):
    rows = [("k", i + 1, t, 1.0) for i, t in enumerate([1, 17, 2, 77, 3])]
    df = spark.createDataFrame(rows, "sensor_id string, seq long, ts long, temperature double")
    got = {r.ts: r["class"] for r in classify_lateness(df, 15, 2, 60).collect()}
    assert got == {1: "on_time", 17: "on_time", 2: "late_ok", 77: "on_time", 3: "dropped"}


def test_word_count_and_split_udtf(spark):
    # Made-up text lines for the test.
    lines = spark.createDataFrame([("Hello spark",), ("Hello  you",), ("",), ("you ",)], "value string")
    got = {r.word: r.cnt for r in word_count(lines).collect()}
    assert got == {"Hello": 2, "spark": 1, "": 2, "you": 2}
    ids = spark.createDataFrame([("sensor_1",), ("_",)], "sensor_id string")
    toks = [(r.sensor_id, r.pos, r.token, r.len) for r in split_lateral(ids, "sensor_id", "_").collect()]
    assert toks == [("sensor_1", 0, "sensor", 6), ("sensor_1", 1, "1", 1)]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0)], "id string, temp double")
    updates = spark.createDataFrame([("a", 9.0), ("d", 4.0)], "id string, temp double")
    once = upsert_rows(target, updates, ["id"])
    twice = upsert_rows(once, updates, ["id"])
    expected = {("a", 9.0), ("b", None), ("c", 3.0), ("d", 4.0)}
    assert {tuple(r) for r in once.collect()} == expected == {tuple(r) for r in twice.collect()}


def test_keyed_state_lists_every_reading(spark):
    from streamkit.operators.state import keyed_state_snapshot

    rows = [(i, "ab"[i % 2], float(i)) for i in range(40)]
    got = keyed_state_snapshot(spark.createDataFrame(rows, "seq long, k string, v double"), "k", "seq", "v", bucket_rows=7)
    want = sorted((k, i // 2 + 1, v) for i, k, v in rows)
    assert sorted((r["k"], r["pos"], r["v"]) for r in got.collect()) == want
    assert {(r["k"], r["reading_count"], r["last_temperature"], r["route_counts"]["High"]) for r in got.collect()} == {
        ("a", 20, 38.0, 11), ("b", 20, 39.0, 12)}
