"""Event-time jobs: watermarks, lateness and windows in arrival order.

The watermark a reading meets is the highest event time among earlier
arrivals (over all sensors) minus the delay.  A window counts a reading only
while that watermark has not reached the window's end; allowed lateness
extends that for re-firings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.lateness import coldest_firings
from streamkit.operators.time_windows import session_windows, windowed_aggregate
from streamkit.operators.watermark import (
    DROPPED,
    ON_TIME,
    classify_lateness,
    with_max_before,
    with_watermark_after,
    with_watermark_before,
)
from streamkit.plans.common import (
    ALLOWED_LATENESS,
    WATERMARK_DELAY,
    WINDOW_SECONDS,
    reading_ranges,
    readings,
    seq_buckets,
    ts_buckets,
)


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival, the 2 s bounded-out-of-orderness watermark right after it."""
    r = readings(spark, data_dir).select("seq", "ts")
    return with_watermark_after(r, WATERMARK_DELAY).select("seq", "watermark")


WATERMARK_AFTER_EACH_ARRIVAL_SQL = """
SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 2 AS watermark
FROM sensor_readings
"""


def watermark_ascending_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose event time is below the highest seen before them (an ascending watermark's violations)."""
    r = readings(spark, data_dir).select("seq", "ts")
    d = with_max_before(r, out="max_before")
    return d.filter(F.col("ts") < F.col("max_before")).select("seq", "ts", "max_before")


OUT_OF_ORDER_ARRIVALS_SQL = """
SELECT seq, ts, max_before FROM (
  SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM sensor_readings)
WHERE ts < max_before
"""


def _classified(spark: SparkSession, data_dir: str, ranges: dict | None = None) -> DataFrame:
    ranges = ranges or reading_ranges(spark, data_dir)
    r = readings(spark, data_dir, with_temperature=True)
    return classify_lateness(r, WINDOW_SECONDS, WATERMARK_DELAY, ALLOWED_LATENESS, bucket=seq_buckets(ranges))


def late_row_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading labelled on_time, late_ok or dropped for 15 s windows (2 s delay, 60 s lateness)."""
    return _classified(spark, data_dir).select("seq", "sensor_id", "window_end", "class")


_CLASSIFIED_CTE = """
WITH r AS (
  SELECT seq, sensor_id, ts, temperature,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
         ts - (ts % 15) + 15 AS window_end
  FROM sensor_readings WHERE temperature IS NOT NULL),
c AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < window_end THEN 'on_time'
                 WHEN wm < window_end + 60 THEN 'late_ok' ELSE 'dropped' END AS class
  FROM r)
"""

LATENESS_CLASS_SQL = _CLASSIFIED_CTE + "SELECT seq, sensor_id, window_end, class FROM c"


def late_row_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings too late even for the allowed lateness: the late side output, rows unchanged."""
    c = _classified(spark, data_dir)
    return c.filter(F.col("class") == DROPPED).select("seq", "sensor_id", "ts", "temperature")


TOO_LATE_ROWS_SQL = _CLASSIFIED_CTE + "SELECT seq, sensor_id, ts, temperature FROM c WHERE class = 'dropped'"


def event_time_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 15 s event-time window, the max temperature over rows that beat the watermark.

    ``ts`` is that of the window's first counted row by arrival, as a keyed
    ``max`` keeps the first record's other fields.
    """
    c = _classified(spark, data_dir).filter(F.col("class") == ON_TIME)
    return (c.groupBy("sensor_id", "window_end")
            .agg(F.min_by("ts", "seq").alias("ts"), F.max("temperature").alias("max_temperature")))


EVENT_WINDOW_MAX_SQL = _CLASSIFIED_CTE + """
SELECT sensor_id, window_end, arg_min(ts, seq) AS ts, max(temperature) AS max_temperature
FROM c WHERE class = 'on_time' GROUP BY sensor_id, window_end
"""


def _time_window_counts(spark: SparkSession, data_dir: str, size: int, slide: int | None) -> DataFrame:
    ranges = reading_ranges(spark, data_dir)
    r = with_watermark_before(readings(spark, data_dir), WATERMARK_DELAY, bucket=seq_buckets(ranges))
    r = r.withColumn("rt", F.timestamp_seconds("ts"))
    counts = F.col("wm").isNull() | (F.col("wm") < F.unix_seconds(F.col("window.end")))
    agg = windowed_aggregate(r, "sensor_id", "rt", size,
                             [F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")],
                             slide=slide, counts=counts)
    return agg.select("sensor_id", "cnt", "avg_temp", F.col("window.end").alias("window_end"))


def group_tumble_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """3 s tumbling event-time windows: count and mean temperature per sensor, with the window end."""
    return _time_window_counts(spark, data_dir, 3, None)


_WM_CTE = """
WITH r AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM sensor_readings)
"""

TUMBLE_3S_EVENT_COUNT_AVG_SQL = _WM_CTE + """
SELECT sensor_id, count(*) AS cnt, avg(temperature) AS avg_temp,
       make_timestamp((ts - ts % 3 + 3) * 1000000) AS window_end
FROM r WHERE wm IS NULL OR wm < ts - ts % 3 + 3
GROUP BY sensor_id, ts - ts % 3 + 3
"""


def group_hop_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding event-time windows of 3 s every 2 s: count and mean temperature per sensor and window."""
    return _time_window_counts(spark, data_dir, 3, 2)


HOP_3S_EVERY_2S_EVENT_COUNT_AVG_SQL = _WM_CTE + """
, w AS (SELECT r.*, 2 * k + 3 AS e FROM r, generate_series((ts - 1) // 2, ts // 2) AS g(k))
SELECT sensor_id, count(*) AS cnt, avg(temperature) AS avg_temp, make_timestamp(e * 1000000) AS window_end
FROM w WHERE wm IS NULL OR wm < e
GROUP BY sensor_id, e
"""


def group_session_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time sessions with a 2 s gap per sensor: bounds, count and mean temperature."""
    ranges = reading_ranges(spark, data_dir)
    r = with_watermark_before(readings(spark, data_dir), WATERMARK_DELAY, bucket=seq_buckets(ranges))
    counted = r.filter(F.col("wm").isNull() | (F.col("wm") < F.col("ts") + 2))
    s = session_windows(counted, "sensor_id", "ts", 2, "temperature", bucket=ts_buckets(ranges))
    return s.select("sensor_id",
                    F.timestamp_seconds("session_start").alias("window_start"),
                    F.timestamp_seconds(F.col("session_last") + 2).alias("window_end"),
                    "cnt", (F.col("sum_v") / F.col("cnt_v")).alias("avg_temp"))


SESSION_2S_EVENT_COUNT_AVG_SQL = _WM_CTE + """
, c AS (SELECT * FROM r WHERE wm IS NULL OR wm < ts + 2),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) <= 2 THEN 0 ELSE 1 END AS st FROM c),
s AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g)
SELECT sensor_id, make_timestamp(min(ts) * 1000000) AS window_start,
       make_timestamp((max(ts) + 2) * 1000000) AS window_end, count(*) AS cnt, avg(temperature) AS avg_temp
FROM s GROUP BY sensor_id, sid
"""


def window_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final contents of a keyed table of 15 s window counts and means, fed by on-time and late rows."""
    c = _classified(spark, data_dir).filter(F.col("class") != DROPPED)
    return (c.groupBy("sensor_id", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")))


WINDOW_STATS_WITH_LATENESS_SQL = _CLASSIFIED_CTE + """
SELECT sensor_id, window_end, count(*) AS cnt, avg(temperature) AS avg_temp
FROM c WHERE class <> 'dropped' GROUP BY sensor_id, window_end
"""


def coldest_per_window_with_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coldest reading of every firing of 15 s event-time windows with 60 s allowed lateness."""
    ranges = reading_ranges(spark, data_dir)
    return coldest_firings(_classified(spark, data_dir, ranges), "sensor_id", "seq", "ts", "temperature",
                           bucket=seq_buckets(ranges))


COLDEST_PER_FIRING_SQL = _CLASSIFIED_CTE + """
, firing AS (
  SELECT sensor_id, window_end, -1 AS fired_by, seq, ts, temperature FROM c WHERE class = 'on_time'
  UNION ALL
  SELECT l.sensor_id, l.window_end, l.seq AS fired_by, x.seq, x.ts, x.temperature
  FROM c l JOIN c x ON x.sensor_id = l.sensor_id AND x.window_end = l.window_end
   AND (x.class = 'on_time' OR (x.class = 'late_ok' AND x.seq <= l.seq))
  WHERE l.class = 'late_ok')
SELECT sensor_id, window_end, fired_by, seq, ts, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, window_end, fired_by ORDER BY temperature, seq) AS rn
  FROM firing)
WHERE rn = 1
"""
