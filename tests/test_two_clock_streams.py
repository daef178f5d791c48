"""Silences and live limits against one walk over all rows, for several ways to cut the streams into batches."""

from __future__ import annotations

import datetime
import random
import tempfile
from collections import defaultdict

import pytest

from streamkit.sources.tables import LIMITS_SCHEMA, READINGS_SCHEMA
from streamkit.streaming import live_limits, silences

START = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def _at(seconds):
    return START + datetime.timedelta(seconds=seconds)


def _readings(seed):
    # Made-up readings: gaps of exactly 10 s, just under and over it, equal times, repeated and null temperatures.
    rng, rows, clock = random.Random(seed), [], 0.0
    for seq in range(80):
        clock += rng.choice([0, 0, 1, 3, 5, 9.999999, 10, 10.000001, 25])
        rows.append((seq * 2, f"s{rng.choice([1, 1, 1, 2, 3])}", 0, rng.choice([None, 5.0, 8.0, 15.0, 20.0, 20.0]), _at(clock)))
    return rows


def _changes(seed, last):
    # Made-up limits: some at the very time of a reading, some taken away, two at one time.
    rng = random.Random(seed + 50)
    times = sorted(rng.choice(last) for _ in range(25))
    return [(3 * i, f"s{rng.choice([1, 1, 2, 4])}", rng.choice([None, 0.0, 3.0, 5.0, 12.0]), t) for i, t in enumerate(times)]


def _plain(rows):
    return sorted((tuple(v.astimezone(datetime.timezone.utc) if isinstance(v, datetime.datetime) else v for v in r) for r in rows), key=str)


def _silences(rows):
    times, out, wait = defaultdict(set), [], datetime.timedelta(seconds=10)
    for _, sensor, _, _, at in rows:
        times[sensor].add(at)
    for sensor, mine in times.items():
        mine = sorted(mine)
        out += [(sensor, a, a + wait, b) for a, b in zip(mine, [*mine[1:], None]) if b is None or b - a >= wait]
    return _plain(out)


def _jumps(rows, changes):
    previous, out = {}, []
    for seq, sensor, _, now, at in rows:
        if now is None:
            continue
        limit = max(((t, no, c) for no, s, c, t in changes if s == sensor and t <= at), key=lambda c: c[:2], default=(0, 0, None))[2]
        limit = 10.0 if limit is None else limit
        if sensor in previous and abs(now - previous[sensor]) >= limit:
            out.append((seq, sensor, previous[sensor], now, limit))
        previous[sensor] = now
    return _plain(out)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("seed,cuts", [(0, []), (1, [1, 2, 40]), (2, [20, 21, 60, 79])])
def test_silences(spark, seed, cuts):
    rows, top = _readings(seed), tempfile.mkdtemp(prefix="silences-")
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        _land(spark, rows[a:b], READINGS_SCHEMA, f"{top}/in")
        silences.run_silences(spark.readStream.schema(READINGS_SCHEMA).parquet(f"{top}/in"), 10, f"{top}/out", f"{top}/checkpoint")
    got = _plain(silences.all_silences(spark, 10, f"{top}/out").collect())
    assert got == _silences(rows)
    fired = spark.read.parquet(f"{top}/out/silences").where("back IS NULL")
    assert fired.count() == fired.distinct().count() == fired.select("sensor_id", "seen").distinct().count()


@pytest.mark.parametrize("seed,turns", [
    (0, [(80, 25)]), (1, [(80, 0), (80, 10), (80, 25)]), (2, [(0, 25), (30, 25), (31, 25), (80, 25)]), (3, [(20, 3), (21, 15), (60, 16), (80, 25)])])
def test_live_limits_whichever_stream_runs_ahead(spark, seed, turns):
    rows, top = _readings(seed), tempfile.mkdtemp(prefix="limits-")
    changes = _changes(seed, [r[4] for r in rows])
    read, changed = 0, 0
    for r, c in turns:
        _land(spark, rows[read:r], READINGS_SCHEMA, f"{top}/readings")
        _land(spark, changes[changed:c], LIMITS_SCHEMA, f"{top}/limits")
        read, changed = r, c
        live_limits.run_live_limits(spark.readStream.schema(READINGS_SCHEMA).parquet(f"{top}/readings"),
                                    spark.readStream.schema(LIMITS_SCHEMA).parquet(f"{top}/limits"), f"{top}/out", f"{top}/checkpoint")
    want = _jumps(rows, changes)
    assert _plain(live_limits.all_jumps(spark, f"{top}/out").collect()) == want
    assert len({w[4] for w in want}) > 2


def test_readings_are_put_in_order_once_a_batch(spark, capsys):
    rows = _readings(0)
    batch = live_limits.both_streams(spark.createDataFrame(rows, READINGS_SCHEMA),
                                     spark.createDataFrame(_changes(0, [r[4] for r in rows[:40]]), LIMITS_SCHEMA))
    _, state = live_limits.judge(batch, {name: spark.createDataFrame([], schema) for name, schema in live_limits.STATE.items()})
    assert state["waiting"].count() > 0
    state["waiting"].explain()
    assert "Window" not in capsys.readouterr().out
