"""Changelogs of updating aggregates.

An aggregate over an unbounded keyed input changes with every row.  A
retract changelog reports each change as a pair: retract the old result,
add the new one.  Folding the changelog (apply adds, undo retracts) gives
the final grouped result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.operators.scan import DEFAULT_BUCKET_ROWS, ordered_scan, range_buckets


def retract_changelog(df: DataFrame, key: str, order: str, partials: dict[str, tuple[str, Column | str]],
                      finish, out: str, bucket_rows: int = DEFAULT_BUCKET_ROWS,
                      bucket: Column | None = None) -> DataFrame:
    """Retract changelog of a running aggregate per key.

    ``partials`` are the accumulator fields as running aggregates
    (``{name: (fn, col)}``), ``finish`` maps a dict of accumulator columns to
    the result column.  For the key's k-th row: if k > 1, ``is_add`` false with
    the result after k - 1 rows at ``step = 2k - 2``; then ``is_add`` true with
    the result after k rows at ``step = 2k - 1``.
    """
    b = bucket if bucket is not None else range_buckets(df, order, bucket_rows)
    running = {f"_now_{n}": spec for n, spec in partials.items()}
    running["_k"] = ("count", F.lit(1))
    before = {f"_was_{n}": spec for n, spec in partials.items()}
    d = ordered_scan(df, [key], [order], b, running=running, running_before=before)
    now = finish({n: F.col(f"_now_{n}") for n in partials})
    was = finish({n: F.col(f"_was_{n}") for n in partials})
    k = F.col("_k")
    events = F.array(
        F.struct((2 * k - 2).alias("step"), F.lit(False).alias("is_add"), was.alias(out), (k > 1).alias("_keep")),
        F.struct((2 * k - 1).alias("step"), F.lit(True).alias("is_add"), now.alias(out), F.lit(True).alias("_keep")),
    )
    return (d.select(key, F.explode(events).alias("_e"))
            .filter(F.col("_e._keep"))
            .select(key, F.col("_e.step").cast("long").alias("step"), F.col("_e.is_add").alias("is_add"),
                    F.col("_e." + out).alias(out)))
