"""Ordered scans per key that stay parallel when one key holds much of the data.

Running aggregates ("the maximum so far"), previous-row lookups and the global
watermark all need rows in order.  The textbook window
``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task,
and a global prefix (no key at all) sends the whole table to one task.  With
a hot key holding a third of the rows that does not survive scale.

``ordered_scan`` cuts the order column into range buckets of bounded row
count and works in two levels:

1. Per ``(key, bucket)``, aggregate each requested measure (and the last row
   for lags).  This table is small: at most one row per non-empty bucket.
2. Over that small table, a window per key ordered by bucket gives the
   *carry*: the aggregate of every earlier bucket, or the last row of the
   previous non-empty bucket.
3. Join the carry back on ``(key, bucket)`` and finish with an ordinary
   window inside each ``(key, bucket)``, combined with the carry.

The join and the in-bucket window share one hash partitioning on
``(key, bucket)``, so the rows are shuffled once, and no task sorts more than
one bucket.  For a global scan the carry table has one row per bucket, a size
fixed by the bucket count, and is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkit.session import SHUFFLE_TASKS

#: Rows per bucket when the caller does not say.  A bucket is what one task
#: sorts in the final window, so this bounds per-task memory.
DEFAULT_BUCKET_ROWS = 1 << 20
#: A table is cut into at least this many buckets unless they would get fewer
#: than ``SMALLEST_BUCKET`` rows, so mid-sized tables use several tasks too.
LEAST_BUCKETS = 8
SMALLEST_BUCKET = 1000
#: Quantiles measured of an order column; buckets are cut at some of them.
QUANTILES = 10_000

_AGG = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}
_BUCKET = "_scan_bucket"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def range_buckets(df: DataFrame, order: Column | str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> Column:
    """Bucket expression cutting ``order`` at approximate quantiles, about ``bucket_rows`` rows apart.

    One small aggregate job reads the order column (column pruning makes it a
    one-column scan).  The returned expression never falls as ``order``
    rises: rows in a lower bucket always come first.
    """
    measured = column_ranges(df.select(_as_col(order).alias("_o")), ["_o"])["_o"]
    return buckets_from_range(order, measured, bucket_rows)


def scan_layout(df: DataFrame, order: Column | str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> tuple[Column, int | None]:
    """:func:`range_buckets`, and the number of tasks that gives each about a bucket's rows.

    None leaves the number to Spark, which suits tables of a few buckets.  Larger ones compress so well that Spark
    would merge many buckets into one task.
    """
    measured = column_ranges(df.select(_as_col(order).alias("_o")), ["_o"])["_o"]
    buckets = math.ceil(measured[0] / max(1, bucket_rows))
    spread = max(buckets, int(df.sparkSession.conf.get(SHUFFLE_TASKS))) if buckets > LEAST_BUCKETS else None
    return buckets_from_range(order, measured, bucket_rows), spread


def column_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[int, list]]:
    """``{col: (count, quantiles)}`` for numeric columns, from one pass over just those columns.

    Jobs measure their base table once and derive every bucketing of the
    query from it, so the bucketing never re-runs the query's own upstream
    work.  Counts from the base table are an upper bound for any filtered or
    derived table, which only makes buckets smaller.
    """
    shares = F.split(F.lit(",".join(str(k / QUANTILES) for k in range(1, QUANTILES))), ",").cast("array<double>")
    aggs = [a for c in cols for a in (F.count(c), F.percentile_approx(c, shares, 10 * QUANTILES))]
    row = df.agg(*aggs).first()
    return {c: (row[2 * i], row[2 * i + 1] or []) for i, c in enumerate(cols)}


def buckets_from_range(order: Column | str, measured: tuple[int, list],
                       bucket_rows: int = DEFAULT_BUCKET_ROWS) -> Column:
    """Bucket expression for ``order`` from a measured ``(count, quantiles)``: how many cuts are at or below it."""
    n, quantiles = measured
    buckets = max(1, math.ceil(n / max(1, bucket_rows)), min(LEAST_BUCKETS, n // SMALLEST_BUCKET))
    buckets = min(buckets, len(quantiles) + 1)
    cuts = sorted({int(quantiles[k * (len(quantiles) + 1) // buckets - 1]) for k in range(1, buckets)})
    if not cuts:
        return F.lit(0).cast("long")
    table = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<long>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))))
    # A binary search; reading beyond the last cut gives null, which moves nothing.
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= _as_col(order), at + step).otherwise(at))
    return found.cast("long")


def fixed_buckets(order: Column | str, width: int) -> Column:
    """Bucket expression with a fixed width of ``width`` order units."""
    return F.floor(_as_col(order) / F.lit(int(width))).cast("long")


def _combine(fn: str, carry: Column, within: Column) -> Column:
    if fn == "max":
        return F.greatest(carry, within)
    if fn == "min":
        return F.least(carry, within)
    # sum and count: nulls mean "nothing yet" on either side
    return (F.when(carry.isNull(), within)
            .when(within.isNull(), carry)
            .otherwise(carry + within))


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    *,
    running: Mapping[str, tuple[str, Column | str]] | None = None,
    running_before: Mapping[str, tuple[str, Column | str]] | None = None,
    lags: Mapping[str, Column | str] | None = None,
    peers: bool = False,
    shared_shuffle: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add running aggregates and previous-row values per key in ``order``.

    ``bucket`` must be monotone non-decreasing in ``order`` (see
    :func:`range_buckets`).  ``keys`` may be empty for a scan over the whole
    table; key values must not be null.

    * ``running``: ``{out: (fn, col)}`` with ``fn`` in max, min, sum, count;
      the aggregate over the key's rows up to and including this one.
    * ``running_before``: the same over strictly earlier rows only (null, or
      0 for count, when there are none).
    * ``lags``: ``{out: col}``, the value of ``col`` on the key's previous row;
      null for the first row.
    * ``peers``: when true, ``running`` uses a range frame, so rows equal in
      ``order`` (a single column) see each other.  Peers share a bucket.
    * ``shared_shuffle``: when the input is itself costly (the output of
      another scan, a join or an aggregation), shuffle it once on
      ``(key, bucket)`` and let the per-bucket aggregate and the final window
      share that exchange, so the upstream runs once.  For a plain table scan
      the default reads the input twice instead: once for a map-side
      combined per-bucket aggregate and once for the main shuffle, which
      moves less data than reading the shuffled rows twice.
    * ``tasks``: how many tasks share the final window (see :func:`scan_layout`).
    """
    keys = list(keys)
    order = list(order)
    running = dict(running or {})
    running_before = dict(running_before or {})
    lags = dict(lags or {})
    specs = [(out, fn, _as_col(c), False) for out, (fn, c) in running.items()]
    specs += [(out, fn, _as_col(c), True) for out, (fn, c) in running_before.items()]

    d = df.withColumn(_BUCKET, bucket)
    if shared_shuffle:
        # One shuffle on (key, bucket) feeds both the per-bucket aggregate and
        # the final window; the identical exchange under both branches is
        # reused, so the upstream is computed once.
        d = d.repartition(*[F.col(k) for k in keys], F.col(_BUCKET))
    part_aggs = []
    for i, (_, fn, c, _) in enumerate(specs):
        part_aggs.append(_AGG[fn](c).alias(f"_p{i}"))
    lag_items = list(lags.items())
    # A single order column keeps max_by on fixed-width types, so the
    # per-bucket aggregate stays a hash aggregate.
    order_struct = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(o) for o in order])
    for j, (_, c) in enumerate(lag_items):
        part_aggs.append(F.max_by(_as_col(c), order_struct).alias(f"_l{j}"))
    if not part_aggs:
        return df

    part = d.groupBy(*keys, _BUCKET).agg(*part_aggs)
    wk = Window.partitionBy(*keys).orderBy(_BUCKET) if keys else Window.orderBy(_BUCKET)
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for i, (_, fn, _, _) in enumerate(specs):
        merge = "sum" if fn == "count" else fn
        carry_cols.append(_AGG[merge](F.col(f"_p{i}")).over(before).alias(f"_c{i}"))
    for j in range(len(lag_items)):
        carry_cols.append(F.lag(F.col(f"_l{j}")).over(wk).alias(f"_k{j}"))
    carry = part.select(*keys, _BUCKET, *carry_cols)

    if tasks:
        d = d.repartition(tasks, *keys, _BUCKET)
    if keys:
        joined = d.join(carry, keys + [_BUCKET])
    else:
        joined = d.join(F.broadcast(carry), [_BUCKET])

    wb = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    out_cols = {}
    for i, (out, fn, c, exclusive) in enumerate(specs):
        if exclusive:
            frame = wb.rowsBetween(Window.unboundedPreceding, -1)
        elif peers:
            frame = wb.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        else:
            frame = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        within = _AGG[fn](c).over(frame)
        value = _combine(fn, F.col(f"_c{i}"), within)
        if fn == "count":
            value = F.coalesce(value, F.lit(0).cast("long"))
        out_cols[out] = value
    if lag_items:
        first_in_bucket = F.row_number().over(wb) == 1
        for j, (out, c) in enumerate(lag_items):
            out_cols[out] = F.when(first_in_bucket, F.col(f"_k{j}")).otherwise(F.lag(_as_col(c)).over(wb))
    result = joined.withColumns(out_cols)
    helper = [_BUCKET] + [f"_c{i}" for i in range(len(specs))] + [f"_k{j}" for j in range(len(lag_items))]
    return result.drop(*helper)


def running_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                     out: str = "n") -> DataFrame:
    """Number each key's rows 1, 2, 3, ... in ``order`` (a distributed ``row_number``)."""
    return ordered_scan(df, keys, order, bucket, running={out: ("count", F.lit(1))})
