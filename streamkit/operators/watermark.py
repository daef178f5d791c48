"""Bounded-out-of-orderness watermarks over a table in arrival order.

A stream's watermark after some arrivals is the highest event time seen so
far minus a fixed delay, taken across all keys.  On a table that is a prefix
maximum over the arrival order, which :func:`ordered_scan` computes without
funnelling the table through one task.  From it follow the lateness classes
of event-time windows with allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.functions.timefn import window_end_seconds
from streamkit.operators.scan import DEFAULT_BUCKET_ROWS, ordered_scan, range_buckets

ON_TIME = "on_time"
LATE_OK = "late_ok"
DROPPED = "dropped"


def with_max_before(df: DataFrame, *, order: str = "seq", time: str = "ts", out: str = "max_before",
                    bucket_rows: int = DEFAULT_BUCKET_ROWS,
                    bucket: Column | None = None) -> DataFrame:
    """Add the highest ``time`` among strictly earlier arrivals (null for the first row)."""
    b = bucket if bucket is not None else range_buckets(df, order, bucket_rows)
    return ordered_scan(df, [], [order], b, running_before={out: ("max", time)})


def with_max_through(df: DataFrame, *, order: str = "seq", time: str = "ts", out: str = "max_through",
                     bucket_rows: int = DEFAULT_BUCKET_ROWS,
                     bucket: Column | None = None) -> DataFrame:
    """Add the highest ``time`` among arrivals up to and including this row."""
    b = bucket if bucket is not None else range_buckets(df, order, bucket_rows)
    return ordered_scan(df, [], [order], b, running={out: ("max", time)})


def with_watermark_before(df: DataFrame, delay: int, *, order: str = "seq", time: str = "ts",
                          out: str = "wm", bucket_rows: int = DEFAULT_BUCKET_ROWS,
                          bucket: Column | None = None) -> DataFrame:
    """The watermark a row meets on arrival: max event time of earlier rows minus ``delay``.

    Null for the very first row, which therefore never counts as late.
    """
    d = with_max_before(df, order=order, time=time, out="_mb", bucket_rows=bucket_rows, bucket=bucket)
    return d.withColumn(out, F.col("_mb") - F.lit(delay)).drop("_mb")


def with_watermark_after(df: DataFrame, delay: int, *, order: str = "seq", time: str = "ts",
                         out: str = "watermark", bucket_rows: int = DEFAULT_BUCKET_ROWS,
                         bucket: Column | None = None) -> DataFrame:
    """The watermark right after a row arrives (it never decreases in arrival order)."""
    d = with_max_through(df, order=order, time=time, out="_mt", bucket_rows=bucket_rows, bucket=bucket)
    return d.withColumn(out, F.col("_mt") - F.lit(delay)).drop("_mt")


def lateness_class(wm: Column, window_end: Column, lateness: int) -> Column:
    """``on_time`` before the window closes, ``late_ok`` within the allowed lateness, else ``dropped``."""
    return (F.when(wm.isNull() | (wm < window_end), F.lit(ON_TIME))
            .when(wm < window_end + F.lit(lateness), F.lit(LATE_OK))
            .otherwise(F.lit(DROPPED)))


def classify_lateness(df: DataFrame, size: int, delay: int, lateness: int, *,
                      order: str = "seq", time: str = "ts",
                      bucket_rows: int = DEFAULT_BUCKET_ROWS,
                      bucket: Column | None = None) -> DataFrame:
    """Add ``wm``, ``window_end`` (epoch seconds) and ``class`` for tumbling windows of ``size``."""
    d = with_watermark_before(df, delay, order=order, time=time, bucket_rows=bucket_rows, bucket=bucket)
    d = d.withColumn("window_end", window_end_seconds(time, size))
    return d.withColumn("class", lateness_class(F.col("wm"), F.col("window_end"), lateness))


def counts_before_close(wm: Column, window_end: Column) -> Column:
    """A row counts toward a window's firing when no watermark has reached the window end."""
    return wm.isNull() | (wm < window_end)
