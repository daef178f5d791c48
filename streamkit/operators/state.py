"""Keyed state made visible: value, list and map state per key as a table.

A keyed function keeps a value (a running count and the last reading), a list
(all readings in arrival order) and a map (counts per route label) for each
key.  The table form computes the state each key holds after all its rows.  A
list has no bound, so it comes as rows with their position instead of being
collected: a distributed scan numbers them, and a hot key's list is spread over
as many tasks as its rows need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.operators.count_windows import number_rows
from streamkit.operators.scan import DEFAULT_BUCKET_ROWS


def keyed_state_snapshot(df: DataFrame, key: str, order: str, value: str, threshold: float = 16.0,
                         bucket_rows: int = DEFAULT_BUCKET_ROWS, bucket: Column | None = None) -> DataFrame:
    """One row per list entry: ``pos`` from 1 and ``value``, beside the key's value and map state."""
    summary = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.max_by(value, order).alias("last_temperature"),
        F.create_map(F.lit("High"), F.count_if(F.col(value) > threshold),
                     F.lit("Low"), F.count_if(F.col(value) <= threshold)).alias("route_counts"))
    entries = number_rows(df.select(key, order, value), key, order, "pos", bucket_rows, bucket)
    return entries.select(key, "pos", value).join(summary, key)
