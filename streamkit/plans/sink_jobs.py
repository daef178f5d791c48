"""Jobs whose results feed key-value, table and search-index sinks.

Each returns the rows the sink ends up holding; :mod:`streamkit.sinks`
writes them (last write wins for keyed targets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.numbers import java_double_string
from streamkit.plans.common import readings
from streamkit.sinks.table import upsert_rows
from streamkit.sources.tables import read_sensor_temp


def _latest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings(spark, data_dir, with_temperature=True)
    return r.groupBy("sensor_id").agg(F.max_by("temperature", "seq").alias("temp"))


def latest_temp_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash ``sensor_temp``: each sensor's last arrived temperature as text."""
    latest = _latest_temperature(spark, data_dir)
    return latest.select(F.lit("sensor_temp").alias("hash"), F.col("sensor_id").alias("field"),
                         java_double_string("temp").alias("value"))


def latest_temp_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor_temp table after upserting each sensor's last arrived temperature."""
    latest = _latest_temperature(spark, data_dir).select(F.col("sensor_id").alias("id"), "temp")
    return upsert_rows(read_sensor_temp(spark, data_dir), latest, ["id"])


LATEST_TEMP_MERGED_SQL = """
WITH latest AS (SELECT sensor_id AS id, arg_max(temperature, seq) AS temp
                FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id)
SELECT id, temp FROM latest
UNION ALL
SELECT id, temp FROM sensor_temp WHERE id NOT IN (SELECT id FROM latest)
"""


def search_documents_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search document per reading: id, temp and ts as strings."""
    r = readings(spark, data_dir, with_temperature=True)
    return r.select("seq", F.col("sensor_id").alias("id"), java_double_string("temperature").alias("temp"),
                    F.col("ts").cast("string").alias("ts"))


def search_upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per sensor: reading count and mean temperature, replaced by key."""
    r = readings(spark, data_dir)
    return r.groupBy(F.col("sensor_id").alias("id")).agg(F.count(F.lit(1)).alias("cnt"),
                                                          F.avg("temperature").alias("avg_temp"))


COUNT_AVG_PER_SENSOR_SQL = """
SELECT sensor_id AS id, count(*) AS cnt, avg(temperature) AS avg_temp FROM sensor_readings GROUP BY sensor_id
"""
