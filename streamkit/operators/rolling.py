"""Running aggregates per key in arrival order: one output row per input row.

A keyed stream's rolling ``max``/``min``/``maxBy``/``reduce`` emits, for every
record, the aggregate of the key's records so far.  On a table that is a
running window per key; :func:`ordered_scan` evaluates it in seq buckets so a
hot key does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.operators.scan import DEFAULT_BUCKET_ROWS, ordered_scan, scan_layout


def rolling_max_first_fields(df: DataFrame, key: str, order: str, value: str, first_field: str,
                             bucket_rows: int = DEFAULT_BUCKET_ROWS,
                             bucket: Column | None = None) -> DataFrame:
    """Running max of ``value``; ``first_<first_field>`` keeps the key's first record's field.

    This is what a keyed ``max(field)`` reports: only the aggregated field
    moves, the rest of the record stays that of the key's first arrival.
    """
    b, tasks = (bucket, None) if bucket is not None else scan_layout(df, order, bucket_rows)
    d = ordered_scan(df, [key], [order], b, tasks=tasks, running={
        "max_" + value: ("max", value),
        "_first": ("min", F.struct(F.col(order), F.col(first_field))),
    })
    return d.withColumn("first_" + first_field, F.col("_first." + first_field)).drop("_first")


def rolling_max_by(df: DataFrame, key: str, order: str, value: str, fields: Sequence[str],
                   prefix: str = "best_", bucket_rows: int = DEFAULT_BUCKET_ROWS,
                   bucket: Column | None = None) -> DataFrame:
    """For every row, the whole record with the highest ``value`` so far; the earliest wins ties."""
    b, tasks = (bucket, None) if bucket is not None else scan_layout(df, order, bucket_rows)
    best = F.struct(F.col(value).alias("v"), (-F.col(order)).alias("neg_order"),
                    *[F.col(f).alias(f) for f in fields])
    d = ordered_scan(df, [key], [order], b, tasks=tasks, running={"_best": ("max", best)})
    return d.withColumns({prefix + f: F.col("_best." + f) for f in fields}).drop("_best")


def rolling_min(df: DataFrame, key: str, order: str, value: str, out: str,
                bucket_rows: int = DEFAULT_BUCKET_ROWS,
                bucket: Column | None = None) -> DataFrame:
    """Running minimum of ``value``; the row keeps its own other fields (a keyed reduce)."""
    b, tasks = (bucket, None) if bucket is not None else scan_layout(df, order, bucket_rows)
    return ordered_scan(df, [key], [order], b, tasks=tasks, running={out: ("min", value)})


def running_count(df: DataFrame, keys: Sequence[str], order: str, out: str = "cnt",
                  bucket_rows: int = DEFAULT_BUCKET_ROWS,
                  bucket: Column | None = None) -> DataFrame:
    """1, 2, 3, ... per key in ``order``; with no keys, a count over the whole table."""
    b, tasks = (bucket, None) if bucket is not None else scan_layout(df, order, bucket_rows)
    return ordered_scan(df, list(keys), [order], b, tasks=tasks, running={out: ("count", F.lit(1))})


def with_previous(df: DataFrame, key: str, order: str, cols: dict[str, str],
                  bucket_rows: int = DEFAULT_BUCKET_ROWS,
                  bucket: Column | None = None) -> DataFrame:
    """Add the previous row's values per key (``{out: col}``), null on a key's first row."""
    b, tasks = (bucket, None) if bucket is not None else scan_layout(df, order, bucket_rows)
    return ordered_scan(df, [key], [order], b, tasks=tasks, lags=cols)
