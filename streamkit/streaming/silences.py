"""Sensors that fall silent, by a timer that each reading sets and the next one cancels.

The clock is the time at which readings were taken in.  A timer that is due fires once, as soon as
the readings of any sensor show that its time has passed.  When the sensor reports again, its row is
written once more with the time of return.  Readings must arrive in the order of that clock, as they
do where it is set on arrival; readings without a sensor or a time are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.scan import buckets_from_range, column_ranges, ordered_scan
from streamkit.streaming.batches import latest_by_key, read_batches
from streamkit.streaming.steps import Step, Tables, latest_state, run_steps

SECOND = 1_000_000
#: Times are microseconds.  ``fired`` says that the timer of the sensor's last reading has gone off.
STATE = {"timers": "sensor_id string, seen long, fired boolean"}
SILENCES = "sensor_id string, seen long, back long"


def silence_step(seconds: int) -> Step:
    """Timers that fire in a batch, and returns of sensors whose timer had fired or was due."""
    wait = seconds * SECOND

    def step(batch: DataFrame, state: Tables) -> tuple[Tables, Tables]:
        rows = batch.select("sensor_id", F.unix_micros("ingest_ts").alias("seen")).where("sensor_id IS NOT NULL AND seen IS NOT NULL")
        timers = state["timers"]
        times = rows.unionByName(timers.drop("fired")).distinct()
        measured = column_ranges(times, ["seen"])["seen"]
        spaced = ordered_scan(times, ["sensor_id"], ["seen"], buckets_from_range("seen", measured), lags={"before": "seen"})
        returns = spaced.where(F.col("seen") - F.col("before") >= wait).select(
            "sensor_id", F.col("before").alias("seen"), F.col("seen").alias("back"))
        now = F.lit(times.agg(F.max("seen")).first()[0]).cast("long")
        last = (rows.withColumn("fired", F.lit(False)).unionByName(timers).groupBy("sensor_id")
                .agg(F.max(F.struct("seen", "fired")).alias("last")).select("sensor_id", "last.*"))
        due = F.col("seen") + wait <= now
        fires = last.where(~F.col("fired") & due).select("sensor_id", "seen", F.lit(None).cast("long").alias("back"))
        return {"silences": returns.unionByName(fires)}, {"timers": last.withColumn("fired", F.col("fired") | due)}

    return step


def run_silences(stream: DataFrame, seconds: int, folder: str, checkpoint: str) -> None:
    """Write a row to ``silences`` for each timer that fires, and again when its sensor is back."""
    run_steps(stream.select("sensor_id", "ingest_ts"), silence_step(seconds), STATE, folder, checkpoint)


def all_silences(spark: SparkSession, seconds: int, folder: str) -> DataFrame:
    """One row per silence; timers that are still open fire too, as if no reading came any more."""
    written = latest_by_key(read_batches(spark, f"{folder}/silences", f"{SILENCES}, _batch int", keep_batch=True), ["sensor_id", "seen"])
    still_open = latest_state(spark, STATE, folder)["timers"].where(~F.col("fired")).select(
        "sensor_id", "seen", F.lit(None).cast("long").alias("back"))
    return written.unionByName(still_open).select(
        "sensor_id", F.timestamp_micros("seen").alias("last_seen"),
        F.timestamp_micros(F.col("seen") + seconds * SECOND).alias("fired_at"), F.timestamp_micros("back").alias("back_at"))
