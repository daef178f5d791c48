"""Row-at-a-time jobs: routing, renaming, views, scalar and table functions, task tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamkit.operators.routing import high_low_selector, route_labels, side_output_tag
from streamkit.operators.state import keyed_state_snapshot as _keyed_state_snapshot
from streamkit.operators.udfs import register_hash_code, split_lateral
from streamkit.plans.common import readings

HIGH_THRESHOLD = 16.0
MAIN_THRESHOLD = 15.0


def high_low_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route labels from a selector: High above 16.0, otherwise Low."""
    r = readings(spark, data_dir, with_temperature=True)
    return route_labels(r, high_low_selector("temperature", HIGH_THRESHOLD)).select("seq", "sensor_id", "route")


HIGH_LOW_ROUTE_SQL = """
SELECT seq, sensor_id, CASE WHEN temperature > 16.0 THEN 'High' ELSE 'Low' END AS route
FROM sensor_readings WHERE temperature IS NOT NULL
"""


def high_low_warning_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split at 16.0, map high readings to warnings and low ones to normal status, merge both."""
    r = readings(spark, data_dir, with_temperature=True)
    routed = route_labels(r, high_low_selector("temperature", HIGH_THRESHOLD))
    status = F.when(F.col("route") == "High", F.lit("high warning")).otherwise(F.lit("normal"))
    return routed.select("seq", "sensor_id", "temperature", status.alias("status"))


HIGH_WARNING_OR_NORMAL_SQL = """
SELECT seq, sensor_id, temperature, CASE WHEN temperature > 16.0 THEN 'high warning' ELSE 'normal' END AS status
FROM sensor_readings WHERE temperature IS NOT NULL
"""


def low_temp_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each reading for the main output (>= 15.0) or the low-temp side output."""
    r = readings(spark, data_dir, with_temperature=True)
    return r.select("seq", "sensor_id", "temperature", side_output_tag("temperature", MAIN_THRESHOLD).alias("output"))


MAIN_OR_LOW_TEMP_SQL = """
SELECT seq, sensor_id, temperature, CASE WHEN temperature >= 15.0 THEN 'main' ELSE 'low-temp' END AS output
FROM sensor_readings WHERE temperature IS NOT NULL
"""


def sensor_filter_project(spark: SparkSession, data_dir: str, view: str = "sensor_view") -> DataFrame:
    """A query over a named view with renamed fields: seq, id and temp of sensor_1's readings."""
    r = readings(spark, data_dir).select("seq", F.col("sensor_id").alias("id"), "ts",
                                         F.col("temperature").alias("temp"))
    r.createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, id, temp FROM {view} WHERE id = 'sensor_1'")


SENSOR_1_READINGS_SQL = """
SELECT seq, sensor_id AS id, temperature AS temp FROM sensor_readings WHERE sensor_id = 'sensor_1'
"""


def temp_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square of each reading's temperature (null stays null)."""
    return readings(spark, data_dir).select("seq", F.pow("temperature", 2).alias("temp2"))


TEMPERATURE_SQUARED_SQL = "SELECT seq, power(temperature, 2) AS temp2 FROM sensor_readings"


def rowtime_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with event time ``rt`` (a UTC timestamp from epoch seconds) and a 2 s watermark on it."""
    r = readings(spark, data_dir)
    out = r.select("seq", F.col("sensor_id").alias("id"), "ts", "temperature",
                   F.timestamp_seconds("ts").alias("rt"))
    return out.withWatermark("rt", "2 seconds")


EVENT_TIME_COLUMN_SQL = """
SELECT seq, sensor_id AS id, ts, temperature, make_timestamp(ts * 1000000) AS rt FROM sensor_readings
"""


_WORKER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("worker", T.IntegerType()),
])


def _tag_with_task(batches):
    """Per task: open once, tag every row with the task's partition index, close at the end."""
    from pyspark import TaskContext

    ctx = TaskContext.get()
    index = ctx.partitionId() if ctx is not None else 0   # open
    try:
        for pdf in batches:
            yield pdf.assign(worker=index)[["seq", "sensor_id", "worker"]]
    finally:
        index = None                                        # close: release per-task resources


def tag_worker_index(spark: SparkSession, data_dir: str, parallelism: int | None = None) -> DataFrame:
    """Tag each reading with the index of the parallel task that processed it."""
    r = readings(spark, data_dir).select("seq", "sensor_id")
    if parallelism:
        r = r.repartition(parallelism)
    return r.mapInPandas(_tag_with_task, _WORKER_SCHEMA)


def hash_code_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct sensor id, the registered scalar function: JVM string hash times 3, 32-bit wrapping."""
    name = register_hash_code(spark, "hash_code", factor=3)
    ids = readings(spark, data_dir).select("sensor_id").distinct()
    return ids.select("sensor_id", F.call_function(name, F.col("sensor_id")).alias("hash_code"))


def split_id_table_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table function joined laterally: each sensor id split on '_' into (pos, token, len)."""
    r = readings(spark, data_dir).select("seq", "sensor_id")
    return split_lateral(r, "sensor_id", "_").select("seq", "sensor_id", F.col("pos").cast("int").alias("pos"),
                                                     "token", "len")


def keyed_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value, list and map state a keyed function holds after all readings, a row per list entry."""
    r = readings(spark, data_dir, with_temperature=True)
    return _keyed_state_snapshot(r, "sensor_id", "seq", "temperature")
