"""Event-time jobs on streams whose results don't depend on how the stream was cut into batches.

Spark moves a query's watermark once per micro-batch, so which rows count as late depends on
the batches.  The jobs here judge each row by the rows that arrived before it, as
the table forms do: the highest event time of earlier batches is carried over, and within a batch a
prefix maximum over the arrival order takes it on.

A job is a ``step``: from a batch and the state before it, it makes outputs and the state
after it.  Each batch writes its outputs and state into folders named by the batch and reads the
state of the batch before, so a batch that runs again after a failure replaces what it wrote.
Batches must arrive in ``seq`` order; within a batch any order will do.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.functions.timefn import window_end_seconds
from streamkit.operators.expiry import expirations
from streamkit.operators.over import over_range, over_rows, over_unbounded
from streamkit.operators.scan import buckets_from_range, column_ranges, ordered_scan
from streamkit.operators.watermark import DROPPED, LATE_OK, ON_TIME, lateness_class, with_max_before
from streamkit.session import written
from streamkit.streaming.batches import BATCH_COL, read_batches, write_batch

Tables = dict[str, DataFrame]
READING = "seq long, sensor_id string, ts long, temperature double"
CLOCK = "clock"
FOREVER = 1 << 62


@dataclass(frozen=True)
class Job:
    """``step(batch, state, watermark before, watermark after)`` gives the batch's outputs and the next state.

    Each row of the batch carries the watermark it met in ``wm``, null for the very first.  ``outputs`` and
    ``state`` hold the schemas by name.
    """

    delay: int
    outputs: dict[str, str]
    state: dict[str, str]
    step: Callable[[DataFrame, Tables, int | None, int | None], tuple[Tables, Tables]]


def _state(spark: SparkSession, job: Job, folder: str, batch_id: int) -> tuple[Tables, int | None]:
    """State after ``batch_id``, and the highest event time so far; empty before the first batch."""
    if batch_id < 0:
        return {k: spark.createDataFrame([], v) for k, v in job.state.items()}, None
    read = lambda name, schema: spark.read.schema(schema).parquet(f"{folder}/state/{name}/{BATCH_COL}={batch_id}")
    return {k: read(k, v) for k, v in job.state.items()}, read(CLOCK, "highest long").first()[0]


def run_job(stream: DataFrame, job: Job, folder: str, checkpoint: str) -> None:
    """Take up all readings that have arrived, then stop; outputs and state go below ``folder``."""
    def process(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        state, highest = _state(spark, job, folder, batch_id - 1)
        rows = with_max_before(df.select("seq", "sensor_id", "ts", "temperature"), out="wm")
        carried = F.lit(highest).cast("long")
        rows = rows.withColumn("wm", F.greatest("wm", carried) - job.delay).persist()
        try:
            after = rows.agg(F.greatest(F.max("ts"), carried)).first()[0]
            marks = [None if h is None else h - job.delay for h in (highest, after)]
            outputs, state = job.step(rows, state, *marks)
            for name, table in outputs.items():
                write_batch(table, f"{folder}/{name}", batch_id)
            for name, table in state.items():
                write_batch(table, f"{folder}/state/{name}", batch_id)
            write_batch(spark.createDataFrame([(after,)], "highest long"), f"{folder}/state/{CLOCK}", batch_id)
        finally:
            rows.unpersist()

    (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def latest_state(spark: SparkSession, job: Job, folder: str) -> tuple[Tables, int | None]:
    """State after the last batch that was written whole; its clock is written last."""
    clocks = read_batches(spark, f"{folder}/state/{CLOCK}", f"highest long, {BATCH_COL} int", keep_batch=True)
    last = clocks.agg(F.max(BATCH_COL)).first()[0]
    return _state(spark, job, folder, -1 if last is None else last)


def output(spark: SparkSession, job: Job, folder: str, name: str) -> DataFrame:
    """Everything the job has written to one output."""
    return read_batches(spark, f"{folder}/{name}", job.outputs[name])


# --- windows that fire, and fire again for late rows

CELL = "sensor_id string, window_end long, on_time long, late long, coldest struct<temperature: double, seq: long, ts: long>"


def window_completeness(size: int, delay: int, lateness: int) -> Job:
    """Readings per sensor and window by lateness, with the coldest accepted one.

    A window is written to ``windows`` when the watermark passes its end, and again in each batch that
    brings late rows for it.  Rows too late even for that go to ``late``, and their number to
    ``windows``.  Only windows that can still change are kept as state.
    """
    key = ["sensor_id", "window_end"]

    def step(batch: DataFrame, state: Tables, before: int | None, after: int | None) -> tuple[Tables, Tables]:
        rows = batch.withColumn("window_end", window_end_seconds("ts", size))
        rows = rows.withColumn("class", lateness_class(F.col("wm"), F.col("window_end"), lateness))
        dropped = rows.where(F.col("class") == DROPPED)
        fresh = rows.where(F.col("class") != DROPPED).groupBy(*key).agg(
            F.count_if(F.col("class") == ON_TIME).alias("on_time"), F.count_if(F.col("class") == LATE_OK).alias("late"),
            F.min(F.struct("temperature", "seq", "ts")).alias("coldest"))
        cells = (state["cells"].withColumn("again", F.lit(0)).unionByName(fresh.withColumn("again", F.col("late")))
                 .groupBy(*key).agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"),
                                    F.min("coldest").alias("coldest"), F.sum("again").alias("again")))
        cells = written(cells, "cells")  # read for the windows that fire and for the state
        fires = (F.col("window_end") <= F.lit(after)) & ((F.col("again") > 0) | (F.col("window_end") > F.lit(
            -FOREVER if before is None else before)))
        lost = dropped.groupBy(*key).agg(F.count("*").alias("dropped"))
        windows = cells.where(fires).drop("again").withColumn("dropped", F.lit(0).cast("long")).unionByName(
            lost, allowMissingColumns=True)
        return ({"windows": windows, "late": dropped.select("seq", "sensor_id", "ts", "temperature")},
                {"cells": cells.where(F.col("window_end") + lateness > F.lit(after)).drop("again")})

    return Job(delay, {"windows": f"{CELL}, dropped long", "late": READING}, {"cells": CELL}, step)


def current_windows(spark: SparkSession, job: Job, folder: str) -> DataFrame:
    """One row per window: its last firing, or what an open window holds so far, and its dropped rows."""
    fired = read_batches(spark, f"{folder}/windows", f"{job.outputs['windows']}, {BATCH_COL} int", keep_batch=True)
    cells = latest_state(spark, job, folder)[0]["cells"].withColumn(BATCH_COL, F.lit((1 << 31) - 1))
    values = F.struct("on_time", "late", "coldest")
    return (fired.unionByName(cells, allowMissingColumns=True).groupBy("sensor_id", "window_end")
            .agg(F.max_by(values, F.when(F.col("on_time").isNotNull(), F.col(BATCH_COL))).alias("last"),
                 F.coalesce(F.sum("dropped"), F.lit(0)).alias("dropped"))
            .select("sensor_id", "window_end", F.coalesce("last.on_time", F.lit(0)).alias("on_time"),
                    F.coalesce("last.late", F.lit(0)).alias("late"), "dropped", F.col("last.coldest.seq").alias("coldest_seq"),
                    F.col("last.coldest.ts").alias("coldest_ts"),
                    F.col("last.coldest.temperature").alias("coldest_temperature")))


# --- readings in event-time order

def release(batch: DataFrame, waiting: DataFrame, after: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Late rows, rows whose turn has come, and rows that wait for others.

    A row at or behind the watermark it meets is late.  Others wait until the watermark reaches them:
    from then on no row that sorts before them can be accepted.
    """
    late = F.col("wm").isNotNull() & (F.col("ts") <= F.col("wm"))
    accepted = batch.where(~late).drop("wm").unionByName(waiting)
    return batch.where(late).drop("wm"), accepted.where(F.col("ts") <= after), accepted.where(F.col("ts") > after)


ALERT = "kind string, seq long, sensor_id string, at long"
LAST = "sensor_id string, ts long, seq long, temperature double"
TIMER = "sensor_id string, setter long, deadline long"


def _follow(rows: DataFrame, state: Tables, jump: float, interval: int, until: Column) -> tuple[DataFrame, Tables]:
    """Alerts of ``rows``, which come after all rows the state knows, and the state after them.

    No further row can come at or before ``until``, so timers due by then expire.
    """
    measured = column_ranges(rows, ["ts"])["ts"]
    d = ordered_scan(rows, ["sensor_id"], ["ts", "seq"], buckets_from_range("ts", measured), lags={"earlier": "temperature"},
                     running_before={"latest": ("max", "ts")})
    last = state["last"].select("sensor_id", F.col("temperature").alias("stored"))
    d = written(d.join(last, "sensor_id", "left").withColumn("previous", F.coalesce("earlier", "stored")), "ordered")
    jumps = d.where(F.abs(F.col("temperature") - F.col("previous")) >= jump).select(
        F.lit("jump").alias("kind"), "seq", "sensor_id", F.col("ts").alias("at"))
    clears = F.col("previous").isNull() | (F.col("temperature") < F.col("previous"))
    timed = d.select(F.col("sensor_id").alias("key"), F.col("seq").alias("order"), F.col("ts").alias("time"),
                     clears.alias("clears"), "latest")
    fired, left = expirations(timed, interval, buckets_from_range("time", measured),
                              state["timers"].withColumnRenamed("sensor_id", "key"), by=["time", "order"])
    latest = F.struct("ts", "seq", "temperature")
    seen = (rows.unionByName(state["last"]).groupBy("sensor_id").agg(F.max(latest).alias("r")).select("sensor_id", "r.*"))
    risen = fired.unionByName(left.where(F.col("deadline") <= until)).select(
        F.lit("rising").alias("kind"), F.col("setter").alias("seq"), F.col("key").alias("sensor_id"), F.col("deadline").alias("at"))
    timers = left.where(F.col("deadline") > until).withColumnRenamed("key", "sensor_id")
    return jumps.unionByName(risen), {"last": seen, "timers": timers}


def event_time_alerts(delay: int, jump: float, interval: int) -> Job:
    """Alerts on readings in event-time order: jumps of ``jump`` degrees, and no fall for ``interval`` seconds.

    Alerts are appended to ``alerts`` as they become certain, late readings to ``late``.  Readings need a temperature.
    """
    def step(batch: DataFrame, state: Tables, before: int | None, after: int | None) -> tuple[Tables, Tables]:
        late, ready, waiting = release(batch, state["waiting"], F.lit(after))
        alerts, known = _follow(ready, state, jump, interval, F.lit(after))
        return {"alerts": alerts, "late": late}, {"waiting": waiting, **known}

    return Job(delay, {"alerts": ALERT, "late": READING}, {"waiting": READING, "last": LAST, "timers": TIMER}, step)


def all_alerts(spark: SparkSession, job: Job, folder: str, jump: float, interval: int) -> DataFrame:
    """Alerts and late readings so far, and those that follow if no reading comes any more."""
    state, _ = latest_state(spark, job, folder)
    alerts, _ = _follow(state["waiting"], state, jump, interval, F.lit(FOREVER))
    late = output(spark, job, folder, "late").select(F.lit("late").alias("kind"), "seq", "sensor_id", F.col("ts").alias("at"))
    return (output(spark, job, folder, "alerts").unionByName(late).unionByName(alerts))


# --- OVER windows

FRAMES = ("seq long, sensor_id string, ts long, range_cnt long, range_avg double, rows_cnt long, rows_avg double, "
          "all_cnt long, all_avg double")
TOTALS = "sensor_id string, cnt long, total double, known long"


def _frames(rows: DataFrame, state: Tables, seconds: int, preceding: int) -> DataFrame:
    """The three frames of each of ``rows``, which come after all rows the state knows."""
    fresh = rows.withColumn("new", F.lit(True))
    near = fresh.unionByName(state["tail"].withColumn("new", F.lit(False)))
    key = ["sensor_id", "ts", "temperature"]
    measured = column_ranges(near, ["ts"])["ts"]
    bucket = buckets_from_range("ts", measured)
    framed = over_rows(near, key[0], ["ts", "seq"], key[2], preceding, ["ts", "seq", "temperature", "new"], bucket=bucket)
    framed = framed.withColumnsRenamed({"cnt": "rows_cnt", "avg_temperature": "rows_avg"})
    framed = over_range(framed, *key, seconds, round_places=1, time_range=measured).where("new")
    framed = written(framed.withColumnsRenamed({"cnt": "range_cnt", "avg_temperature": "range_avg"}), "framed")
    so_far = ordered_scan(framed, ["sensor_id"], ["ts"], bucket, peers=True, running={
        "n": ("count", F.lit(1)), "s": ("sum", "temperature"), "k": ("count", "temperature")})
    plus = lambda new, old: F.coalesce(new, F.lit(0)) + F.coalesce(old, F.lit(0))
    return (so_far.join(state["totals"], "sensor_id", "left")
            .select("seq", "sensor_id", "ts", "range_cnt", "range_avg", "rows_cnt", "rows_avg", plus("n", "cnt").alias("all_cnt"),
                    F.try_divide(plus("s", "total"), plus("k", "known")).alias("all_avg")))


def over_windows(delay: int, seconds: int, preceding: int) -> Job:
    """Count and mean per reading over its sensor's last ``seconds``, last rows and all rows, in event-time order.

    Each reading is written to ``frames`` once, when no further one can enter its frames; late ones
    go to ``late``.  Between batches only the tail that later frames reach back to is kept, and a total per sensor.
    """
    def step(batch: DataFrame, state: Tables, before: int | None, after: int | None) -> tuple[Tables, Tables]:
        late, ready, waiting = release(batch, state["waiting"], F.lit(after))
        new = ready.groupBy("sensor_id").agg(F.count("*").alias("cnt"), F.sum("temperature").alias("total"),
                                             F.count("temperature").alias("known"))
        totals = state["totals"].unionByName(new).groupBy("sensor_id").agg(*(F.sum(c).alias(c) for c in ("cnt", "total", "known")))
        known = ready.unionByName(state["tail"])
        newest = Window.partitionBy("sensor_id").orderBy(F.desc("ts"), F.desc("seq"))
        reach = F.col("ts") > F.lit(after) - seconds
        tail = known.where(reach).unionByName(  # Spark cuts each task's rows to the newest before it shuffles them
            known.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= preceding).drop("place").where(~reach))
        return ({"frames": _frames(ready, state, seconds, preceding), "late": late},
                {"waiting": waiting, "tail": tail, "totals": totals})

    return Job(delay, {"frames": FRAMES, "late": READING}, {"waiting": READING, "tail": READING, "totals": TOTALS}, step)


def all_frames(spark: SparkSession, job: Job, folder: str, seconds: int, preceding: int) -> DataFrame:
    """The frames written so far, and those of waiting readings if none comes any more."""
    state, _ = latest_state(spark, job, folder)
    return output(spark, job, folder, "frames").unionByName(_frames(state["waiting"], state, seconds, preceding))
