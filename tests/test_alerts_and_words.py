"""Rising alerts and heavy hitters on the test tables against exact brute-force results."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from streamkit.operators.alerts import rising_alerts
from streamkit.plans import words
from streamkit.plans.common import readings
from tests import models


def test_rising_alerts_match_fold(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    r = readings(spark, path, with_temperature=True)
    got = rising_alerts(r, "sensor_id", "seq", "ts", "temperature", 10, bucket_rows=500)
    per = defaultdict(list)
    for row in r.select("seq", "sensor_id", "ts", "temperature").collect():
        per[row.sensor_id].append((row.seq, row.ts, row.temperature))
    expected = sorted((k, a, f) for k, rows in per.items() for a, f in models.rising_alerts(rows, 10))
    assert sorted(tuple(x) for x in got.collect()) == expected


def test_heavy_hitters_bounds(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = {r.word: r.est_cnt for r in words.heavy_words_approx(spark, path).collect()}
    lines = [r.value for r in spark.read.parquet(f"{path}/word_lines.parquet").collect()]
    counts = Counter(w for v in lines for w in models.java_split(v, " "))
    n = sum(counts.values())
    k = words.HEAVY_K
    for w, c in counts.items():
        if c > n / k:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= n / (2 * k)
        assert counts[w] - n / (2 * k) <= est <= counts[w]
