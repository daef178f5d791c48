"""Event-time stream jobs against one walk over all rows, for several ways to cut the stream into batches."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict

import pytest

from streamkit.streaming import event_time, jobs


def _readings(seed):
    # Made-up readings: two sensors, many equal times, some rows seconds to minutes late, repeated rows.
    rng, rows, time = random.Random(seed), [], 1000
    for seq in range(90):
        time += rng.choice([0, 0, 1, 1, 2, 12]) if seq % 30 else 70
        late = rng.choice([0] * 6 + [1, 3, 20, 90])
        rows.append((seq * 3, f"s{rng.choice([1, 1, 2])}", time - late, rng.choice([5.0, 10.5, 21.0, 21.0, 22.5])))
    return rows


def _run(spark, rows, cuts, job):
    """Deliver the rows in batches that end at ``cuts``; each is a run of its own, so the job restarts in between."""
    top = tempfile.mkdtemp(prefix="event-time-")
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[a:b], event_time.READING).coalesce(1).write.mode("append").parquet(f"{top}/in")
        stream = spark.readStream.schema(event_time.READING).parquet(f"{top}/in")
        event_time.run_job(stream, job, f"{top}/out", f"{top}/checkpoint")
    return f"{top}/out"


def _judged(rows, delay=2):
    highest = None
    for r in rows:
        yield r, None if highest is None else highest - delay
        highest = r[2] if highest is None else max(highest, r[2])


def _windows(rows):
    cells = defaultdict(lambda: [0, 0, 0, []])
    for (seq, sensor, ts, temp), wm in _judged(rows):
        end = ts - ts % 15 + 15
        kind = 0 if wm is None or wm < end else 1 if wm < end + 60 else 2
        cells[sensor, end][kind] += 1
        if kind < 2:
            cells[sensor, end][3].append((temp, seq, ts))
    return sorted((*k, *c[:3], *((lambda t: (t[1], t[2], t[0]))(min(c[3])) if c[3] else (None,) * 3)) for k, c in cells.items())


def _alerts(rows):
    out, kept = [], defaultdict(list)
    for (seq, sensor, ts, temp), wm in _judged(rows):
        if wm is not None and ts <= wm:
            out.append(("late", seq, sensor, ts))
        else:
            kept[sensor].append((ts, seq, temp))
    for sensor, mine in kept.items():
        mine.sort()
        out += [("jump", b[1], sensor, b[0]) for a, b in zip(mine, mine[1:]) if abs(a[2] - b[2]) >= 10]
        timer = None
        for a, b in zip(mine, mine[1:]):
            if timer and timer[0] <= b[0]:
                out.append(("rising", timer[1], sensor, timer[0]))
                timer = None
            if b[2] < a[2]:
                timer = None
            elif not timer:
                timer = (b[0] + 10, b[1])
        if timer:
            out.append(("rising", timer[1], sensor, timer[0]))
    return sorted(out)


def _frames(rows):
    kept, out = defaultdict(list), []
    for (seq, sensor, ts, temp), wm in _judged(rows):
        if wm is None or ts > wm:
            kept[sensor].append((ts, seq, temp))
    mean = lambda frame: (len(frame), (lambda v: round(sum(v) / len(v), 9) if v else None)([f[2] for f in frame if f[2] is not None]))
    for sensor, mine in kept.items():
        mine.sort(key=lambda r: r[:2])
        for i, (ts, seq, _) in enumerate(mine):
            near = mean([f for f in mine if ts - 2 <= f[0] <= ts])
            out.append((seq, sensor, ts, near[0], near[1], *mean(mine[max(0, i - 2):i + 1]), *mean([f for f in mine if f[0] <= ts])))
    return sorted(out, key=lambda r: r[0])


CUTS = [(0, []), (1, [1, 2, 45]), (2, [30, 31, 60, 89])]


@pytest.mark.parametrize("seed,cuts", CUTS)
def test_windows_count_late_rows(spark, seed, cuts):
    rows = _readings(seed)
    out = _run(spark, rows, cuts, jobs.COMPLETENESS)
    got = sorted(tuple(r) for r in event_time.current_windows(spark, jobs.COMPLETENESS, out).select(
        "sensor_id", "window_end", "on_time", "late", "dropped", "coldest_seq", "coldest_ts", "coldest_temperature").collect())
    want = _windows(rows)
    assert got == want and sum(w[4] for w in want) > 0
    late = event_time.output(spark, jobs.COMPLETENESS, out, "late")
    assert late.count() == sum(w[4] for w in want)


@pytest.mark.parametrize("seed,cuts", CUTS)
def test_alerts_in_event_time_order(spark, seed, cuts):
    rows = _readings(seed)
    out = _run(spark, rows, cuts, jobs.ALERTS)
    got = event_time.all_alerts(spark, jobs.ALERTS, out, jobs.JUMP, jobs.RISING_SECONDS)
    assert sorted(tuple(r) for r in got.collect()) == _alerts(rows)


@pytest.mark.parametrize("seed,cuts", CUTS)
def test_frames_in_event_time_order(spark, seed, cuts):
    rows = [(s, k, t, None if s % 4 == 0 else v) for s, k, t, v in _readings(seed)]
    out = _run(spark, rows, cuts, jobs.FRAMES)
    frames = event_time.all_frames(spark, jobs.FRAMES, out, jobs.FRAME_SECONDS, jobs.ROWS_BEFORE).orderBy("seq").collect()
    want = _frames(rows)
    assert [r["seq"] for r in frames] == [w[0] for w in want]
    for r, w in zip(frames, want):
        got = [round(v, 9) if isinstance(v, float) else v for v in r]
        assert got[:4] + got[5:] == [*w[:4], *w[5:]]
        assert (got[4] is None) == (w[4] is None) and (w[4] is None or abs(got[4] - w[4]) <= 0.05 + 1e-9)


def test_a_batch_that_runs_again_changes_nothing(spark):
    rows = _readings(3)
    out = _run(spark, rows, [40], jobs.ALERTS)
    # The same last batch once more, as after a failure between its outputs and its checkpoint.
    state, highest = event_time._state(spark, jobs.ALERTS, out, 0)
    assert highest == max(r[2] for r in rows[:40])
    top = tempfile.mkdtemp(prefix="event-time-")
    spark.createDataFrame(rows[:40], event_time.READING).coalesce(1).write.parquet(f"{top}/in")
    run = lambda at: event_time.run_job(spark.readStream.schema(event_time.READING).parquet(f"{top}/in"), jobs.ALERTS, out, at)
    run(f"{top}/checkpoint")  # a new checkpoint starts with batch 0 again
    spark.createDataFrame(rows[40:], event_time.READING).coalesce(1).write.mode("append").parquet(f"{top}/in")
    run(f"{top}/checkpoint")
    got = event_time.all_alerts(spark, jobs.ALERTS, out, jobs.JUMP, jobs.RISING_SECONDS)
    assert sorted(tuple(r) for r in got.collect()) == _alerts(rows)
