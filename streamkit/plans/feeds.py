"""Jobs that bring several inputs together: one reading history over all feeds, and a report per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.parse import valid_readings, with_parsed
from streamkit.operators.scan import ordered_scan, range_buckets
from streamkit.plans.common import readings
from streamkit.plans.landed_lines import LINE_RULE_CTE
from streamkit.sources.tables import read_messages, read_sensor_lines, read_sensor_temp
from streamkit.sources.topic import distinct_records

#: Temperatures a sensor reports when it has nothing to measure.
ERROR_CODES = (85.0, -127.0)


def _texts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The feeds that deliver text; each topic record once."""
    records = distinct_records(read_messages(spark, data_dir).select("topic", "partition", "offset", "value"))
    return {"messages": records, "lines": read_sensor_lines(spark, data_dir)}


def rejected_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that :func:`merge_reading_feeds` leaves out: their feed, how often each came, and what is wrong."""
    parts = [with_parsed(df).where("not ok").select(F.lit(feed).alias("feed"), "value", "reason")
             for feed, df in _texts(spark, data_dir).items()]
    return parts[0].unionByName(parts[1]).groupBy("feed", "value", "reason").agg(F.count("*").alias("records"))


def merge_reading_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading of the typed table, the topic and the landed files, with its count in each feed."""
    typed = readings(spark, data_dir, with_temperature=True).withColumnRenamed("sensor_id", "id")
    feeds = {"readings": typed, **{feed: valid_readings(df) for feed, df in _texts(spark, data_dir).items()}}
    # Adding zero turns -0.0 into 0.0.
    parts = [df.select("id", "ts", (F.col("temperature") + 0.0).alias("temperature"),
                       *(F.lit(int(feed == name)).alias(name) for name in feeds)) for feed, df in feeds.items()]
    return (parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("id", "ts", "temperature")
            .agg(*(F.sum(name).alias(name) for name in feeds)))


MERGED_FEEDS_SQL = f"""
SELECT id, ts, temperature + 0.0 AS temperature, count(*) FILTER (feed = 'readings') AS readings,
       count(*) FILTER (feed = 'messages') AS messages, count(*) FILTER (feed = 'lines') AS lines
FROM (SELECT 'readings' AS feed, sensor_id AS id, ts, temperature FROM sensor_readings WHERE temperature IS NOT NULL
      UNION ALL
      ({LINE_RULE_CTE.format(source='(SELECT DISTINCT topic, "partition", "offset", value FROM sensor_messages)')}
       SELECT 'messages', f1, t_ts, t_temp FROM parsed WHERE ok)
      UNION ALL
      ({LINE_RULE_CTE.format(source="sensor_lines")} SELECT 'lines', f1, t_ts, t_temp FROM parsed WHERE ok))
GROUP BY ALL
"""


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: how much it reports, how clean, its longest silence, and its last against its stored temperature.

    Readings are first combined per distinct value and silences per stretch of
    time, so one busy sensor is spread over many tasks.
    """
    r = readings(spark, data_dir)
    values = r.groupBy("sensor_id", "ts", "temperature").agg(
        F.count(F.lit(1)).alias("n"), F.max("ingest_ts").alias("seen"), F.max("seq").alias("seq"))
    has_value = F.col("temperature").isNotNull()
    counts = values.groupBy("sensor_id").agg(
        F.sum("n").alias("readings"),
        F.sum(F.when(has_value, 0).otherwise(F.col("n"))).alias("no_value"),
        F.sum(F.col("n") - 1).alias("repeats"),
        F.sum(F.when(F.col("temperature").isin(*ERROR_CODES), F.col("n")).otherwise(0)).alias("error_codes"),
        F.max("seen").alias("last_seen"),
        F.max_by("temperature", F.when(has_value, F.col("seq"))).alias("last_temp"))

    arrivals = r.where("sensor_id IS NOT NULL AND ingest_ts IS NOT NULL").select(
        "sensor_id", F.unix_micros("ingest_ts").alias("at"))
    gaps = ordered_scan(arrivals, ["sensor_id"], ["at"], range_buckets(arrivals, "at"), lags={"before": "at"})
    silences = gaps.groupBy("sensor_id").agg((F.max(F.col("at") - F.col("before")) / 1e6).alias("longest_silence"))

    stored = read_sensor_temp(spark, data_dir).select(F.col("id").alias("sensor_id"), F.col("temp").alias("stored_temp"))
    numbers = ("readings", "no_value", "repeats", "error_codes")
    return counts.join(silences, "sensor_id", "left").join(stored, "sensor_id", "full").select(
        F.col("sensor_id").alias("id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers),
        "last_seen", "longest_silence", "last_temp", "stored_temp")


SENSOR_HEALTH_SQL = """
WITH gaps AS (
  SELECT *, epoch_us(ingest_ts) - lag(epoch_us(ingest_ts)) OVER (PARTITION BY sensor_id ORDER BY ingest_ts) AS gap
  FROM sensor_readings),
report AS (
  SELECT sensor_id AS id, count(*) AS readings, count(*) - count(temperature) AS no_value,
         count(*) - count(DISTINCT (ts, temperature + 0.0)) AS repeats,
         count(*) FILTER (temperature IN (85.0, -127.0)) AS error_codes, max(ingest_ts) AS last_seen,
         max(gap) / 1e6 AS longest_silence, arg_max(temperature, seq) FILTER (temperature IS NOT NULL) AS last_temp
  FROM gaps GROUP BY sensor_id)
SELECT id, coalesce(readings, 0) AS readings, coalesce(no_value, 0) AS no_value, coalesce(repeats, 0) AS repeats,
       coalesce(error_codes, 0) AS error_codes, last_seen, longest_silence, last_temp, temp AS stored_temp
FROM report FULL JOIN sensor_temp USING (id)
"""
