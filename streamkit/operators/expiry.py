"""Timers that rows of a key set, clear and let expire, spread over tasks even for one steady key.

Per key, in order: a row lets a set timer expire if its deadline is at or before the row's
time; then a clearing row clears a set timer, and any other row sets one, ``interval``
after its own time, if none is set.  Each timer depends on the one before, so a key that
never clears seems to need one long walk over all its rows.

Instead its rows are cut into blocks.  A block is summarised as a map from the timer it receives to
the timer it leaves.  The map has few entries: all deadlines that expire at the same row lead to the same
timer, and a block can only receive deadlines close to its start.  Following the maps from block
to block takes one small table, and then every block knows its first timer and finds
its expirations on its own.

Most rows of a key that often clears decide nothing, and are left out before rows are walked one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.session import written

#: Stand for "no timer received" and "any later deadline" among the deadlines of a map.
NONE, ANY = -(1 << 63), (1 << 63) - 1
#: The block after the last one.
END = ANY

Timer = tuple[int, int] | None  # deadline, order of the row that set it


def summary(rows: Iterable[tuple], interval: int) -> Iterator[tuple[int, Timer, bool]]:
    """The block's map as ``(deadlines up to, timer left, received timer stays)``, from ``(time, order, clears, latest)`` rows.

    ``latest`` is the key's highest time before the row; no deadline can lie more than ``interval`` beyond it.
    """
    timers: list[tuple[int, int, list[int]]] = []  # deadline, order, and the received deadlines that lead here
    idle, soonest = [NONE], ANY
    expired, farthest, untouched = NONE, None, True
    for time, order, clears, latest in rows:
        if farthest is None:
            farthest = (time if latest is None else latest) + interval
        if soonest <= time:
            idle += [d for t in timers if t[0] <= time for d in t[2]]
            timers = [t for t in timers if t[0] > time]
            soonest = min((t[0] for t in timers), default=ANY)
        if untouched and expired < time and expired < farthest:
            expired = time
            idle.append(time)
        if clears:
            idle += [d for t in timers for d in t[2]]
            if untouched:
                idle.append(ANY)
            timers, soonest, untouched = [], ANY, False
        elif idle:
            timers.append((time + interval, order, idle))
            soonest, idle = min(soonest, time + interval), []
    yield from ((d, None, False) for d in idle)
    yield from ((d, t[:2], False) for t in timers for d in t[2])
    if untouched:
        yield ANY, None, True


def follow(timer: Timer, block: Iterable[tuple[int, Timer, bool]]) -> Timer:
    """The timer that a block leaves when it receives ``timer``; its map is sorted."""
    for up_to, left, stays in block:
        if up_to == NONE if timer is None else up_to != NONE and timer[0] <= up_to:
            return timer if stays else left
    return timer


def expired(rows: Iterable[tuple], timer: Timer, interval: int) -> Iterator[tuple[int, int]]:
    """Timers that expire within a block of ``(time, order, clears)`` rows."""
    for time, order, clears in rows:
        if timer and timer[0] <= time:
            yield timer
            timer = None
        if clears:
            timer = None
        elif timer is None:
            timer = (time + interval, order)


def decisive(batch: pa.RecordBatch, interval: int) -> pa.RecordBatch:
    """The rows of ``batch`` that can let a timer expire or hand one on.

    No timer outlives a clearing row, so between two of them rows matter only if they last for ``interval``.
    The first and last such run of each block in the batch stay, as they may get a timer or leave one.
    """
    if not batch.num_rows:
        return batch
    same = [pc.equal(c[1:], c[:-1]).fill_null(False).to_numpy(zero_copy_only=False) for c in batch.columns[:2]]
    opens = np.append(True, ~(same[0] & same[1]))
    clears = batch.column("clears").fill_null(False).to_numpy(zero_copy_only=False)
    runs = np.flatnonzero(opens | np.append(True, clears[:-1]))
    time = batch.column("time").to_numpy()
    lasts = (np.maximum.reduceat(time, runs) - time[runs]).view(np.uint64)  # any two times differ by less than 2^64
    first = opens[runs]
    keep = (lasts >= interval) | first | np.append(first[1:], True)
    return batch.filter(pa.array(np.repeat(keep, np.diff(runs, append=len(time)))))


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Consecutive rows with equal values in the first two columns, also across batches."""
    return groupby((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))), itemgetter(0, 1))


def _batches(rows: Iterator[tuple], columns: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*chunk), columns.values())], list(columns))


_TIMER = {"key": pa.string(), "setter": pa.int64(), "deadline": pa.int64()}


def expirations(rows: DataFrame, interval: int, bucket: Column, before: DataFrame | None = None, *,
                by: Sequence[str] = ("order",), tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Expired timers and the ones left open, each as ``key``, ``setter`` and ``deadline``.

    ``rows`` holds ``key``, ``order``, ``time``, ``clears`` and ``latest``, the key's highest time before the
    row (null if there is none).  They are taken in the order of the columns ``by``, in which ``bucket`` never
    falls.  ``setter`` is the ``order`` of the row that set the timer.  ``before`` holds timers
    that earlier rows left open; their deadlines lie at most ``interval`` after the first row.
    ``tasks`` says how many tasks share the blocks; without it Spark decides.
    """
    block = ["key", "block"]
    dealt = rows.withColumn("block", bucket).select(*block, "time", "order", "clears", "latest")
    dealt = dealt.repartition(tasks, *block) if tasks else dealt.repartition(*block)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((k, b, up_to, *(left or (None, None)), stays) for (k, b), g in _groups(decisive(r, interval) for r in batches)
                 for up_to, left, stays in summary((r[2:] for r in g), interval))
        return _batches(found, {"key": pa.string(), "block": pa.int64(), "up_to": pa.int64(), "deadline": pa.int64(),
                                "setter": pa.int64(), "stays": pa.bool_()})

    maps = dealt.sortWithinPartitions(*block, *by).mapInArrow(
        summaries, "key string, block long, up_to long, deadline long, setter long, stays boolean")
    if before is not None:  # a block before all others that leaves these timers
        maps = maps.unionByName(before.select("key", F.lit(NONE).alias("block"), F.lit(NONE).alias("up_to"), "deadline",
                                              "setter", F.lit(False).alias("stays")))

    def received(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def timers() -> Iterator[tuple]:
            for key, blocks in groupby(_groups(batches), lambda g: g[0][0]):
                timer: Timer = None
                for (_, number), g in blocks:
                    if timer:
                        yield key, timer[1], timer[0], number
                    timer = follow(timer, [(r[2], r[3:5] if r[3] is not None else None, r[5]) for r in g])
                if timer:
                    yield key, timer[1], timer[0], END
        return _batches(timers(), {**_TIMER, "block": pa.int64()})

    # At most a row per key and block; stored, as both results are drawn from it.
    first = written(maps.repartition("key").sortWithinPartitions(*block, "up_to").mapInArrow(
        received, "key string, setter long, deadline long, block long"), "timers")

    def expiring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def timers() -> Iterator[tuple]:
            for (key, _), g in _groups(decisive(r, interval) for r in batches):
                head = next(g)
                timer = (head[6], head[5]) if head[6] is not None else None
                for deadline, setter in expired((r[2:5] for r in chain([head], g)), timer, interval):
                    yield key, setter, deadline
        return _batches(timers(), _TIMER)

    out = (dealt.drop("latest").join(first.hint("merge"), block, "left").sortWithinPartitions(*block, *by)
           .mapInArrow(expiring, "key string, setter long, deadline long"))
    return out, first.where(F.col("block") == END).select("key", "setter", "deadline")
