"""Stateful per-key alerts.

* Jump alert: compare each reading with the key's previous one and alert
  when the absolute change reaches a threshold.  The previous value comes
  from a distributed ordered scan.
* Rising alert: a per-key timer armed while the value does not fall, fired
  when it expires (see :mod:`streamkit.operators.expiry`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.operators.expiry import expirations
from streamkit.operators.scan import DEFAULT_BUCKET_ROWS, ordered_scan, scan_layout


def jump_alerts(df: DataFrame, key: str, order: str, value: str, threshold: float,
                bucket_rows: int = DEFAULT_BUCKET_ROWS,
                bucket: Column | None = None) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous row by at least ``threshold``.

    Adds ``previous`` and ``current``; a key's first row never alerts.
    """
    b, tasks = (bucket, None) if bucket is not None else scan_layout(df, order, bucket_rows)
    d = ordered_scan(df, [key], [order], b, tasks=tasks, lags={"previous": value})
    return (d.filter(F.abs(F.col(value) - F.col("previous")) >= F.lit(threshold))
            .withColumn("current", F.col(value)))


def rising_alerts(df: DataFrame, key: str, order: str, time_col: str, value: str, interval: int,
                  bucket_rows: int = DEFAULT_BUCKET_ROWS,
                  bucket: Column | None = None) -> DataFrame:
    """Alert when a key's value has not fallen for ``interval`` time units.

    Per key in ``order``: the first row only stores its value.  For each
    later row a pending timer whose deadline is at or before the row's time
    fires first; then, if no timer is set and the value did not fall, a timer
    is set for ``time + interval``; if a timer is set and the value fell, it
    is cancelled.  A firing clears the timer and keeps the last value; timers
    still pending at the end fire.  Output: ``sensor_id``, ``armed_at``,
    ``fired_at`` (the deadline).
    """
    base = df.select(F.col(key).alias("key"), F.col(order).alias("order"),
                     F.col(time_col).alias("time"), F.col(value).alias("value"))
    b, tasks = (bucket, None) if bucket is not None else scan_layout(base, "order", bucket_rows)
    rows = ordered_scan(base, ["key"], ["order"], b, tasks=tasks, lags={"previous": "value"},
                        running_before={"latest": ("max", "time")})
    clears = F.col("previous").isNull() | (F.col("value") < F.col("previous"))
    fired, pending = expirations(rows.withColumn("clears", clears), interval, b, tasks=tasks)
    return fired.unionByName(pending).select(F.col("key").alias("sensor_id"),
                                             (F.col("deadline") - interval).alias("armed_at"),
                                             F.col("deadline").alias("fired_at"))
