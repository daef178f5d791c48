"""Jump alerts whose limit comes from a second stream.

Readings and changes of limits are taken up by one query, so one checkpoint holds the progress of
both.  A reading is judged by the latest change that was taken in no later than itself.  It waits
until the changes have passed its time, so the alerts are the same whichever stream runs ahead.
Each stream must arrive in its own order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.scan import buckets_from_range, column_ranges, ordered_scan
from streamkit.session import written
from streamkit.streaming.batches import read_batches
from streamkit.streaming.steps import Tables, latest_state, run_steps

#: Limit of sensors that have none of their own.
USUAL_LIMIT = 10.0
PAIR = "seq long, sensor_id string, previous double, current double, at long"
STATE = {
    "waiting": PAIR,
    "last": "sensor_id string, seq long, current double",
    "limits": "sensor_id string, at long, change_no long, max_change double",
    "clocks": "readings long, changes long",
}
ALERTS = "seq long, sensor_id string, previous double, current double, max_change double"


def both_streams(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Readings with a temperature, and changes of limits, as one stream; rows without sensor or time are left out."""
    sides = (
        readings.where("temperature IS NOT NULL").select(F.lit(False).alias("change"), F.col("seq").alias("no"), "sensor_id",
                                                         F.col("temperature").alias("value"), F.unix_micros("ingest_ts").alias("at")),
        changes.select(F.lit(True).alias("change"), F.col("change_no").alias("no"), "sensor_id",
                       F.col("max_change").alias("value"), F.unix_micros("ingest_ts").alias("at")),
    )
    return sides[0].unionByName(sides[1]).where("sensor_id IS NOT NULL AND at IS NOT NULL")


def _with_previous(readings: DataFrame, last: DataFrame) -> DataFrame:
    """Each reading with the temperature of the one before it; a sensor's first has none and is left out."""
    bucket = buckets_from_range("seq", column_ranges(readings, ["seq"])["seq"])
    d = ordered_scan(readings, ["sensor_id"], ["seq"], bucket, lags={"earlier": "current"})
    d = d.join(last.select("sensor_id", F.col("current").alias("stored")), "sensor_id", "left")
    return d.withColumn("previous", F.coalesce("earlier", "stored")).where("previous IS NOT NULL").select(
        "seq", "sensor_id", "previous", "current", "at")


def _judged(pairs: DataFrame, limits: DataFrame) -> DataFrame:
    """Pairs that differ by at least the limit in force at their time."""
    change = F.struct("at", "change_no", "max_change")
    rows = pairs.withColumn("turn", F.lit(1)).unionByName(
        limits.select("sensor_id", "at", change.alias("set"), F.lit(0).alias("turn")), allowMissingColumns=True)
    bucket = buckets_from_range("at", column_ranges(rows, ["at"])["at"])
    d = ordered_scan(rows, ["sensor_id"], ["at", "turn"], bucket, running={"limit": ("max", "set")})
    d = d.where("turn = 1").withColumn("max_change", F.coalesce("limit.max_change", F.lit(USUAL_LIMIT)))
    return d.where(F.abs(F.col("current") - F.col("previous")) >= F.col("max_change")).select(
        "seq", "sensor_id", "previous", "current", "max_change")


def judge(batch: DataFrame, state: Tables) -> tuple[Tables, Tables]:
    """Alerts on readings that the changes have passed, and what later batches need to know."""
    spark = batch.sparkSession
    readings = batch.where("NOT change").select(F.col("no").alias("seq"), "sensor_id", F.col("value").alias("current"), "at")
    changes = batch.where("change").select("sensor_id", "at", F.col("no").alias("change_no"), F.col("value").alias("max_change"))
    seen = batch.agg(F.max(F.when(~F.col("change"), F.col("at"))).alias("readings"),
                     F.max(F.when(F.col("change"), F.col("at"))).alias("changes"))
    clocks = spark.createDataFrame([tuple(state["clocks"].unionByName(seen).agg(F.max("readings"), F.max("changes")).first())],
                                   STATE["clocks"])
    read_to, changed_to = clocks.first()

    limits = state["limits"].unionByName(changes)
    pairs = written(_with_previous(readings, state["last"]).unionByName(state["waiting"]), "pairs")  # read for alerts and state
    # Another change may still come at the very time of the latest one.
    ready = F.coalesce(F.col("at") < F.lit(changed_to).cast("long"), F.lit(False))

    # Readings yet to be judged are no older than this; of the changes before it only the latest matters.
    settled = F.lit(None if read_to is None or changed_to is None else min(read_to, changed_to)).cast("long")
    old = F.coalesce(F.col("at") <= settled, F.lit(False))
    in_force = limits.where(old).groupBy("sensor_id").agg(F.max(F.struct("at", "change_no", "max_change")).alias("c")).select(
        "sensor_id", "c.*")
    newest = readings.select("sensor_id", "seq", "current").unionByName(state["last"]).groupBy("sensor_id").agg(
        F.max(F.struct("seq", "current")).alias("r")).select("sensor_id", "r.*")
    return ({"alerts": _judged(pairs.where(ready), limits)},
            {"waiting": pairs.where(~ready), "last": newest, "limits": limits.where(~old).unionByName(in_force), "clocks": clocks})


def run_live_limits(readings: DataFrame, changes: DataFrame, folder: str, checkpoint: str) -> None:
    """Append to ``alerts`` each reading that jumped by the limit in force; both streams go on where they ended."""
    run_steps(both_streams(readings, changes), judge, STATE, folder, checkpoint)


def all_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts so far, and those of waiting readings if no limit changes any more."""
    state = latest_state(spark, STATE, folder)
    return read_batches(spark, f"{folder}/alerts", ALERTS).unionByName(_judged(state["waiting"], state["limits"]))
