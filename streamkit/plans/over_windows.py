"""OVER-window jobs per sensor ordered by event time.

Rows the watermark has already passed (``ts <= wm``) are dropped first, as a
streaming OVER aggregate would drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.over import over_range, over_rows, over_unbounded
from streamkit.operators.watermark import with_watermark_before
from streamkit.plans.common import WATERMARK_DELAY, reading_ranges, readings, seq_buckets, ts_buckets


def _kept(spark: SparkSession, data_dir: str, ranges: dict) -> DataFrame:
    r = with_watermark_before(readings(spark, data_dir).select("seq", "sensor_id", "ts", "temperature"),
                              WATERMARK_DELAY, bucket=seq_buckets(ranges))
    return r.filter(F.col("wm").isNull() | (F.col("ts") > F.col("wm"))).drop("wm")


def over_range_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: count and mean (rounded half up to 0.1) over the sensor's last 2 s, plus the time of day."""
    ranges = reading_ranges(spark, data_dir)
    d = over_range(_kept(spark, data_dir, ranges), "sensor_id", "ts", "temperature", 2, round_places=1,
                   time_range=ranges["ts"])
    return d.select("seq", "sensor_id", "ts", "cnt", F.col("avg_temperature").alias("avg_temp"),
                    F.date_format(F.current_timestamp(), "HH:mm:ss").alias("now_time"))


_KEPT_CTE = """
WITH r AS (
  SELECT seq, sensor_id, ts, temperature,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM sensor_readings),
k AS (SELECT * FROM r WHERE wm IS NULL OR ts > wm)
"""

#: The reference form of ``over_range_avg`` without its wall-clock column.
RANGE_2S_COUNT_ROUNDED_AVG_SQL = _KEPT_CTE + """
SELECT seq, sensor_id, ts, count(*) OVER w AS cnt,
       CAST(round(avg(CAST(temperature AS DECIMAL(38, 10))) OVER w, 1) AS DOUBLE) AS avg_temp
FROM k
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def over_rows_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: count and mean over it and the sensor's 2 previous readings in (ts, seq) order."""
    ranges = reading_ranges(spark, data_dir)
    d = over_rows(_kept(spark, data_dir, ranges), "sensor_id", ["ts", "seq"], "temperature", 2,
                  carry=["seq", "ts"], bucket=ts_buckets(ranges), shared_shuffle=True)
    return d.select("seq", "sensor_id", "ts", "cnt", F.col("avg_temperature").alias("avg_temp"))


ROWS_2_PRECEDING_COUNT_AVG_SQL = _KEPT_CTE + """
SELECT seq, sensor_id, ts, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
FROM k
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def over_unbounded_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: count and mean over all the sensor's readings with event time up to its own."""
    ranges = reading_ranges(spark, data_dir)
    d = over_unbounded(_kept(spark, data_dir, ranges), "sensor_id", "ts", "temperature", bucket=ts_buckets(ranges),
                       shared_shuffle=True)
    return d.select("seq", "sensor_id", "ts", "cnt", F.col("avg_temperature").alias("avg_temp"))


CUMULATIVE_COUNT_AVG_SQL = _KEPT_CTE + """
SELECT seq, sensor_id, ts, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
FROM k
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
