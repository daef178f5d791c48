"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.scan import buckets_from_range, column_ranges
from streamkit.sources.tables import read_readings

#: Event-time settings of the windowed jobs: 15 s windows, a watermark 2 s
#: behind the highest event time, and 60 s of allowed lateness.
WINDOW_SECONDS = 15
WATERMARK_DELAY = 2
ALLOWED_LATENESS = 60


def readings(spark: SparkSession, data_dir: str, *, with_temperature: bool = False) -> DataFrame:
    """The readings table, optionally without rows that carry no temperature."""
    r = read_readings(spark, data_dir)
    return r.filter(F.col("temperature").isNotNull()) if with_temperature else r


def reading_ranges(spark: SparkSession, data_dir: str, cols: tuple[str, ...] = ("seq", "ts")) -> dict:
    """Count and quantiles of the readings' numeric columns, from one narrow pass."""
    return column_ranges(read_readings(spark, data_dir), list(cols))


def seq_buckets(ranges: dict, col: str = "seq"):
    """Arrival-order buckets (on column ``col``) derived from the readings' seq range."""
    return buckets_from_range(col, ranges["seq"])


def ts_buckets(ranges: dict, col: str = "ts"):
    """Event-time buckets (on column ``col``) derived from the readings' ts range."""
    return buckets_from_range(col, ranges["ts"])
