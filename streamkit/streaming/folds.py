"""Per-record keyed folds on streams: running counts, rolling maxima and jump alerts.

Each micro-batch runs the same ordered scan as the table form, which spreads a
hot sensor over many tasks, and joins one row per sensor with what earlier
batches left behind.  That state is a small table written per batch: a batch
that runs again reads the state of the batch before it and overwrites its own
output and state, so a replay changes nothing.  Batches must arrive in ``seq``
order; within a batch any order will do.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.operators.scan import ordered_scan, range_buckets
from streamkit.streaming.batches import BATCH_COL, write_batch


@dataclass(frozen=True)
class Fold:
    """``step(batch, before)`` gives the batch's output rows and the state after it, typed by ``state``."""

    step: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]
    state: str


def running_count() -> Fold:
    """``(seq, sensor_id, cnt)``: the number of readings of the sensor so far."""
    def step(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = ordered_scan(batch.select("seq", "sensor_id"), ["sensor_id"], ["seq"], range_buckets(batch, "seq"),
                            running={"n": ("count", F.lit(1))})
        out = rows.join(before, "sensor_id", "left").select(
            "seq", "sensor_id", (F.col("n") + F.coalesce("total", F.lit(0))).alias("cnt"))
        new = batch.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("total"))
        return out, before.unionByName(new).groupBy("sensor_id").agg(F.sum("total").alias("total"))

    return Fold(step, "sensor_id string, total long")


def rolling_max() -> Fold:
    """``(seq, sensor_id, first_ts, max_temperature)``: the highest temperature so far, with the first reading's ts."""
    def step(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = ordered_scan(batch.select("seq", "sensor_id", "temperature"), ["sensor_id"], ["seq"],
                            range_buckets(batch, "seq"), running={"highest": ("max", "temperature")})
        new = batch.groupBy("sensor_id").agg(F.min("seq").alias("first_seq"), F.min_by("ts", "seq").alias("first_ts"),
                                             F.max("temperature").alias("best"))
        after = before.unionByName(new).groupBy("sensor_id").agg(
            F.min_by("first_ts", "first_seq").alias("first_ts"), F.max("best").alias("best"),
            F.min("first_seq").alias("first_seq"))
        out = (rows.join(after.select("sensor_id", "first_ts"), "sensor_id")
               .join(before.select("sensor_id", "best"), "sensor_id", "left")
               .select("seq", "sensor_id", "first_ts", F.greatest("best", "highest").alias("max_temperature")))
        return out, after

    return Fold(step, "sensor_id string, first_seq long, first_ts long, best double")


def jump_alerts(threshold: float) -> Fold:
    """``(seq, sensor_id, previous, current)`` for readings that moved by at least ``threshold``.

    Temperatures must not be null.
    """
    def step(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = ordered_scan(batch.select("seq", "sensor_id", "temperature"), ["sensor_id"], ["seq"],
                            range_buckets(batch, "seq"), lags={"in_batch": "temperature"})
        out = (rows.join(before.select("sensor_id", "last"), "sensor_id", "left")
               .select("seq", "sensor_id", F.coalesce("in_batch", "last").alias("previous"),
                       F.col("temperature").alias("current"))
               .filter(F.abs(F.col("current") - F.col("previous")) >= threshold))
        new = batch.groupBy("sensor_id").agg(F.max("seq").alias("last_seq"), F.max_by("temperature", "seq").alias("last"))
        return out, before.unionByName(new).groupBy("sensor_id").agg(
            F.max_by("last", "last_seq").alias("last"), F.max("last_seq").alias("last_seq"))

    return Fold(step, "sensor_id string, last_seq long, last double")


def run_fold(stream: DataFrame, fold: Fold, out_dir: str, state_dir: str, checkpoint: str) -> None:
    """Write the fold's rows for everything that has arrived, then stop (available-now trigger)."""
    def process(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        before = (session.read.schema(fold.state).parquet(f"{state_dir}/{BATCH_COL}={batch_id - 1}") if batch_id
                  else session.createDataFrame([], fold.state))
        batch = df.persist()
        try:
            out, after = fold.step(batch, before)
            write_batch(out, out_dir, batch_id)
            write_batch(after, state_dir, batch_id)
        finally:
            batch.unpersist()

    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
