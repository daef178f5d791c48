"""Count-window jobs: windows measured in a sensor's readings, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.count_windows import sliding_count_mean, sliding_rows_full, tumbling_rows
from streamkit.plans.common import readings


def count_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every 2nd reading of a sensor, the mean temperature of its last 10 readings or fewer."""
    r = readings(spark, data_dir, with_temperature=True)
    d = sliding_count_mean(r, "sensor_id", "seq", "temperature", size=10, slide=2)
    return d.select("sensor_id", "n", F.col("avg_temperature").alias("avg_temp"))


COUNT_WINDOW_10_EVERY_2_SQL = """
SELECT sensor_id, n, avg_temp FROM (
  SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n,
         avg(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temp
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE n % 2 = 0
"""


def group_tumble_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, count and mean over each complete run of 10 consecutive readings."""
    d = tumbling_rows(readings(spark, data_dir), "sensor_id", "seq", "temperature", 10)
    return d.select("sensor_id", "g", "cnt", F.col("avg_temperature").alias("avg_temp"))


TUMBLE_10_ROWS_SQL = """
SELECT sensor_id, (n + 9) // 10 AS g, count(*) AS cnt, avg(temperature) AS avg_temp FROM (
  SELECT sensor_id, temperature, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n FROM sensor_readings)
GROUP BY sensor_id, (n + 9) // 10 HAVING count(*) = 10
"""


def group_slide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, windows of 10 readings every 5 readings; only full windows emit."""
    d = sliding_rows_full(readings(spark, data_dir), "sensor_id", "seq", "temperature", 10, 5)
    return d.select("sensor_id", "n", "cnt", F.col("avg_temperature").alias("avg_temp"))


SLIDE_10_ROWS_EVERY_5_SQL = """
SELECT sensor_id, n, cnt, avg_temp FROM (
  SELECT sensor_id, row_number() OVER w AS n, count(*) OVER f AS cnt, avg(temperature) OVER f AS avg_temp
  FROM sensor_readings
  WINDOW w AS (PARTITION BY sensor_id ORDER BY seq),
         f AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
WHERE n >= 10 AND (n - 10) % 5 = 0
"""
