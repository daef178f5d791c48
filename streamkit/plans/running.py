"""Running (per-record) jobs in arrival order: rolling aggregates, counters, changelogs and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.numbers import java_double_string
from streamkit.operators.alerts import jump_alerts, rising_alerts
from streamkit.operators.changelog import retract_changelog
from streamkit.operators.rolling import rolling_max_by, rolling_max_first_fields, rolling_min, running_count
from streamkit.operators.udfs import mean_of
from streamkit.plans.common import readings

JUMP_THRESHOLD = 10.0
RISING_SECONDS = 10


def rolling_max_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, the sensor's running max temperature; ``first_ts`` stays its first reading's ts."""
    r = readings(spark, data_dir, with_temperature=True).select("seq", "sensor_id", "ts", "temperature")
    d = rolling_max_first_fields(r, "sensor_id", "seq", "temperature", "ts")
    return d.select("seq", "sensor_id", "first_ts", "max_temperature")


_RUN = "PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

ROLLING_MAX_SQL = f"""
SELECT seq, sensor_id, first_value(ts) OVER (PARTITION BY sensor_id ORDER BY seq) AS first_ts,
       max(temperature) OVER ({_RUN}) AS max_temperature
FROM sensor_readings WHERE temperature IS NOT NULL
"""


def rolling_max_by_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, the sensor's hottest reading so far (earliest arrival wins ties)."""
    r = readings(spark, data_dir, with_temperature=True).select("seq", "sensor_id", "ts", "temperature")
    d = rolling_max_by(r, "sensor_id", "seq", "temperature", ["seq", "ts", "temperature"])
    return d.select("seq", "sensor_id", "best_seq", "best_ts", "best_temperature")


ROLLING_MAX_BY_SQL = """
WITH r AS (SELECT * FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT a.seq, a.sensor_id, b.seq AS best_seq, b.ts AS best_ts, b.temperature AS best_temperature
FROM (SELECT seq, sensor_id,
             max((temperature, -seq)) OVER (PARTITION BY sensor_id ORDER BY seq
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
      FROM r) a
JOIN r b ON b.seq = -a.best[2]
"""


def rolling_min_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, its own ts with the sensor's lowest temperature so far (a keyed reduce)."""
    r = readings(spark, data_dir, with_temperature=True).select("seq", "sensor_id", "ts", "temperature")
    return rolling_min(r, "sensor_id", "seq", "temperature", "min_temperature").select(
        "seq", "sensor_id", "ts", "min_temperature")


ROLLING_MIN_SQL = f"""
SELECT seq, sensor_id, ts, min(temperature) OVER ({_RUN}) AS min_temperature
FROM sensor_readings WHERE temperature IS NOT NULL
"""


def running_count_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, how many readings its sensor has sent so far (1, 2, 3, ...)."""
    r = readings(spark, data_dir).select("seq", "sensor_id")
    return running_count(r, ["sensor_id"], "seq").select("seq", "sensor_id", "cnt")


RUNNING_COUNT_PER_SENSOR_SQL = f"SELECT seq, sensor_id, count(*) OVER ({_RUN}) AS cnt FROM sensor_readings"


def running_count_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, how many readings have arrived so far over all sensors."""
    r = readings(spark, data_dir).select("seq")
    return running_count(r, [], "seq").select("seq", "cnt")


RUNNING_COUNT_ALL_SQL = """
SELECT seq, count(*) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM sensor_readings
"""


def mean_udaf_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract changelog of the per-sensor running mean computed by the user mean aggregate."""
    r = readings(spark, data_dir, with_temperature=True).select("seq", "sensor_id", "temperature")
    mean = mean_of("temperature")
    return retract_changelog(r, "sensor_id", "seq", mean.partials, mean.finish, "avg_temp")


MEAN_CHANGELOG_SQL = """
WITH m AS (
  SELECT sensor_id,
         row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS k,
         avg(temperature) OVER (PARTITION BY sensor_id ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS now_avg,
         avg(temperature) OVER (PARTITION BY sensor_id ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS was_avg
  FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT sensor_id, 2 * k - 2 AS step, false AS is_add, was_avg AS avg_temp FROM m WHERE k > 1
UNION ALL
SELECT sensor_id, 2 * k - 1 AS step, true AS is_add, now_avg AS avg_temp FROM m
"""


def _jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings(spark, data_dir, with_temperature=True).select("seq", "sensor_id", "temperature")
    return jump_alerts(r, "sensor_id", "seq", "temperature", JUMP_THRESHOLD)


def temp_jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose temperature changed by at least 10 degrees from the sensor's previous reading."""
    return _jumps(spark, data_dir).select("seq", "sensor_id", "previous", "current")


TEMPERATURE_JUMPS_SQL = """
SELECT seq, sensor_id, previous, temperature AS current FROM (
  SELECT seq, sensor_id, temperature, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE abs(temperature - previous) >= 10.0
"""


def alerts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts as topic messages: key = sensor id, value = ``(id,previous,current)``."""
    j = _jumps(spark, data_dir)
    value = F.concat(F.lit("("), F.col("sensor_id"), F.lit(","), java_double_string("previous"), F.lit(","),
                     java_double_string("current"), F.lit(")"))
    return j.select("seq", F.col("sensor_id").alias("key"), value.alias("value"))


def temp_rising_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of a per-sensor timer armed while the temperature does not fall for 10 s (event-time clock)."""
    r = readings(spark, data_dir, with_temperature=True).select("seq", "sensor_id", "ts", "temperature")
    return rising_alerts(r, "sensor_id", "seq", "ts", "temperature", RISING_SECONDS)
