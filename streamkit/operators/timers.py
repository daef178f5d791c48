"""Keyed processing-time timers as a table trace.

Each record emits something and registers a timer for its key at
``processing time + delay``.  Timers with equal ``(key, time)`` collapse into
one firing, and every timer fires, also after the last record.  The table
form is the records plus the distinct timers, ``union``-ed into one trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def timer_trace(df: DataFrame, key: str, order: str, proc_time: str, delay_seconds: int,
                record_value: Column) -> DataFrame:
    """Rows ``(kind, key, order, time, value)``: one 'record' per row, one 'timer' per distinct deadline."""
    records = df.select(F.lit("record").alias("kind"), F.col(key), F.col(order),
                        F.col(proc_time).alias("time"), record_value.cast("int").alias("value"))
    deadline = F.col(proc_time) + F.make_interval(secs=F.lit(delay_seconds))
    timers = (df.select(F.col(key), deadline.alias("time")).distinct()
              .select(F.lit("timer").alias("kind"), F.col(key), F.lit(None).cast("long").alias(order),
                      "time", F.lit(None).cast("int").alias("value")))
    return records.unionByName(timers)
