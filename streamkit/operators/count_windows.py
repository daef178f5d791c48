"""Count windows: windows measured in a key's rows instead of in time.

Rows are numbered per key in arrival order (``n``), which a distributed scan
provides.  Each row then lists the few windows it belongs to, and an ordinary
grouped aggregation on ``(key, window)`` computes them all.  This needs no
per-key sort, so a hot key spreads over many groups, and since a window's
rows are consecutive, map-side partial aggregation collapses the copies
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.operators.scan import DEFAULT_BUCKET_ROWS, ordered_scan, scan_layout


def number_rows(df: DataFrame, key: str, order: str, out: str = "n",
                bucket_rows: int = DEFAULT_BUCKET_ROWS,
                bucket: Column | None = None) -> DataFrame:
    """Number each key's rows 1, 2, 3, ... in ``order``."""
    b, tasks = (bucket, None) if bucket is not None else scan_layout(df, order, bucket_rows)
    return ordered_scan(df, [key], [order], b, tasks=tasks, running={out: ("count", F.lit(1))})


def sliding_count_mean(df: DataFrame, key: str, order: str, value: str, size: int, slide: int,
                       bucket_rows: int = DEFAULT_BUCKET_ROWS,
                       bucket: Column | None = None) -> DataFrame:
    """Every ``slide``-th row of a key, the mean of the last ``size`` rows or fewer.

    Fires at ``n = slide, 2 slide, ...``; the window of ``n`` holds rows
    ``max(1, n - size + 1) .. n``, so early windows are partial.  Output:
    key, ``n``, ``avg_<value>``.
    """
    d = number_rows(df.select(key, order, value), key, order, bucket_rows=bucket_rows, bucket=bucket)
    # Row n belongs to the windows ending at multiples of `slide` in [n, n + size - 1].
    first_end = F.ceil(F.col("n") / slide) * slide
    last_end = F.col("n") + size - 1
    ends = F.when(first_end <= last_end, F.sequence(first_end.cast("long"), last_end.cast("long"), F.lit(slide).cast("long")))
    win = (d.withColumn("e", F.explode(ends))
           .groupBy(key, "e")
           .agg(F.count(F.lit(1)).alias("rows"), F.avg(value).alias("avg_" + value)))
    full = F.least(F.col("e"), F.lit(size))
    return (win.filter(F.col("rows") == full)
            .select(key, F.col("e").alias("n"), "avg_" + value))


def tumbling_rows(df: DataFrame, key: str, order: str, value: str, size: int,
                  bucket_rows: int = DEFAULT_BUCKET_ROWS,
                  bucket: Column | None = None) -> DataFrame:
    """Consecutive groups of ``size`` rows per key; an incomplete tail emits nothing.

    Output: key, group number ``g`` (1-based), ``cnt`` and ``avg_<value>``
    (mean of non-null values).
    """
    d = number_rows(df.select(key, order, value), key, order, bucket_rows=bucket_rows, bucket=bucket)
    g = F.ceil(F.col("n") / size).cast("long")
    agg = (d.groupBy(key, g.alias("g"))
           .agg(F.count(F.lit(1)).alias("cnt"), F.avg(value).alias("avg_" + value)))
    return agg.filter(F.col("cnt") == size)


def sliding_rows_full(df: DataFrame, key: str, order: str, value: str, size: int, slide: int,
                      bucket_rows: int = DEFAULT_BUCKET_ROWS,
                      bucket: Column | None = None) -> DataFrame:
    """Windows of ``size`` rows every ``slide`` rows per key; only full windows emit.

    A window ends at each ``n >= size`` with ``(n - size) % slide == 0``.
    Output: key, ``n`` (the window's last row), ``cnt`` and ``avg_<value>``.
    """
    d = number_rows(df.select(key, order, value), key, order, bucket_rows=bucket_rows, bucket=bucket)
    # Window ends e with e >= size, (e - size) % slide == 0 and e - size < n <= e.
    k_lo = F.greatest(F.lit(0), F.ceil((F.col("n") - size) / slide))
    k_hi = F.floor((F.col("n") - 1) / slide)
    ks = F.sequence(k_lo.cast("long"), F.greatest(k_hi, k_lo - 1).cast("long"))
    win = (d.withColumn("k", F.explode(ks))
           .withColumn("e", F.col("k") * slide + size)
           .filter((F.col("e") >= F.col("n")) & (F.col("e") - size < F.col("n")))
           .groupBy(key, "e")
           .agg(F.count(F.lit(1)).alias("cnt"), F.avg(value).alias("avg_" + value)))
    return win.filter(F.col("cnt") == size).select(key, F.col("e").alias("n"), "cnt", "avg_" + value)
