"""OVER windows per key ordered by event time, evaluated without a per-key sort.

* Cumulative frames (``UNBOUNDED PRECEDING``, peers included) are running
  aggregates: a distributed ordered scan over time buckets.
* Range frames (``ts - r .. ts``) use time buckets with a halo: every row
  near a bucket's upper edge is copied into the buckets it reaches as context,
  so each bucket sees the full frame of each of its own rows.
* Row frames (``k PRECEDING``) number the rows per key and let each row
  join the ``k + 1`` frames it belongs to, then aggregate by frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkit.operators.scan import (
    DEFAULT_BUCKET_ROWS,
    buckets_from_range,
    column_ranges,
    ordered_scan,
    range_buckets,
)


def over_unbounded(df: DataFrame, key: str, time_col: str, value: str,
                   bucket_rows: int = DEFAULT_BUCKET_ROWS,
                   bucket: Column | None = None, shared_shuffle: bool = False) -> DataFrame:
    """Count of rows and mean of non-null ``value`` over the key's rows with time <= this row's."""
    b = bucket if bucket is not None else range_buckets(df, time_col, bucket_rows)
    d = ordered_scan(df, [key], [time_col], b, peers=True, shared_shuffle=shared_shuffle, running={
        "cnt": ("count", F.lit(1)), "_s": ("sum", value), "_c": ("count", value)})
    return d.withColumn("avg_" + value, F.col("_s") / F.col("_c")).drop("_s", "_c")


def over_range(df: DataFrame, key: str, time_col: str, value: str, preceding: int,
               round_places: int | None = None, bucket_rows: int = DEFAULT_BUCKET_ROWS,
               time_range: tuple | None = None) -> DataFrame:
    """Count and mean over the key's rows with time in ``[t - preceding, t]`` (both ends, peers in).

    With ``round_places`` the mean is computed exactly in decimal arithmetic
    and rounded half up, as SQL ``ROUND`` does.  Time buckets hold about
    ``bucket_rows`` rows of the whole table; ``time_range`` (count and
    quantiles of the time column) spares the pass that measures it.
    """
    measured = time_range if time_range is not None else column_ranges(df, [time_col])[time_col]
    own, last = (buckets_from_range(t, measured, bucket_rows) for t in (F.col(time_col), F.col(time_col) + preceding))
    # A row is context in every later bucket that starts within `preceding` of it.
    both = (df.withColumn("_own", own).withColumn("_b", F.explode(F.sequence("_own", last)))
            .withColumn("_ctx", F.col("_b") > F.col("_own")).drop("_own"))
    w = Window.partitionBy(key, "_b").orderBy(time_col).rangeBetween(-preceding, 0)
    v = F.col(value)
    if round_places is not None:
        mean = F.round(F.avg(v.cast("decimal(38,10)")).over(w), round_places).cast("double")
    else:
        mean = F.avg(v).over(w)
    out = both.withColumns({"cnt": F.count(F.lit(1)).over(w), "avg_" + value: mean})
    return out.filter(~F.col("_ctx")).drop("_b", "_ctx")


def over_rows(df: DataFrame, key: str, order: list[str], value: str, preceding: int, carry: list[str],
              bucket_rows: int = DEFAULT_BUCKET_ROWS,
              bucket: Column | None = None, shared_shuffle: bool = False,
              position: str | None = None) -> DataFrame:
    """Count and mean of non-null ``value`` over each row and up to ``preceding`` rows before it.

    Rows are ordered per key by ``order`` (first column numeric).  Output:
    key, the ``carry`` columns of the row, ``cnt`` and ``avg_<value>``.

    Rows are shuffled once on ``(key, bucket of order[0])`` and the frame is
    an ordinary row window inside each bucket.  Only a bucket's first
    ``preceding`` rows reach back into earlier buckets; for them a small
    per-bucket table supplies the key's last ``preceding`` rows before the
    bucket (taken from at most ``preceding`` earlier non-empty buckets).
    With ``position`` the output also numbers each key's rows 1, 2, 3, ...
    in ``order`` (bucket row counts summed over earlier buckets plus the
    position inside the bucket).
    """
    k = int(preceding)
    b = bucket if bucket is not None else range_buckets(df, order[0], bucket_rows)
    d = df.withColumn("_b", b)
    if shared_shuffle:
        d = d.repartition(key, "_b")
    w = Window.partitionBy(key, "_b").orderBy(*order)
    frame = w.rowsBetween(-k, 0)
    v = F.col(value)
    d = d.withColumns({
        "_p": F.row_number().over(w),
        "_in_cnt": F.count(F.lit(1)).over(frame),
        "_in_sum": F.sum(v).over(frame),
        "_in_nn": F.count(v).over(frame),
        "_from_end": F.row_number().over(Window.partitionBy(key, "_b").orderBy(*[F.desc(o) for o in order])),
    })
    row = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], v.alias("v"))
    tails = (d.filter(F.col("_from_end") <= max(k, 1)).groupBy(key, "_b")
             .agg(F.sort_array(F.collect_list(row)).alias("_tail"), F.max("_p").alias("_rows")))
    wk = Window.partitionBy(key).orderBy("_b")
    empty = F.array().cast(tails.schema["_tail"].dataType)
    before = F.concat(*[F.coalesce(F.lag("_tail", i).over(wk), empty) for i in range(k, 0, -1)]) if k else empty
    rows_before = F.coalesce(F.sum("_rows").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tails = tails.select(key, "_b", before.alias("_before"), rows_before.alias("_rows_before"))
    tails = tails.select(key, "_b", F.slice("_before", F.greatest(F.size("_before") - k + 1, F.lit(1)), k)
                         .alias("_before"), "_rows_before")
    joined = d.join(tails, [key, "_b"])
    need = F.least(F.lit(k + 1) - F.col("_p"), F.size("_before"))
    borrowed = F.slice("_before", F.size("_before") - need + 1, need)
    add_sum = F.aggregate(borrowed, F.lit(None).cast("double"),
                          lambda acc, x: F.when(x["v"].isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x["v"]))
    add_nn = F.size(F.filter(borrowed, lambda x: x["v"].isNotNull()))
    early = (F.col("_p") <= k) & (F.size("_before") > 0)
    cnt = F.when(early, F.col("_in_cnt") + need).otherwise(F.col("_in_cnt"))
    total = F.when(early, F.when(add_sum.isNull(), F.col("_in_sum"))
                   .when(F.col("_in_sum").isNull(), add_sum)
                   .otherwise(F.col("_in_sum") + add_sum)).otherwise(F.col("_in_sum"))
    nn = F.when(early, F.col("_in_nn") + add_nn).otherwise(F.col("_in_nn"))
    extra = [(F.col("_rows_before") + F.col("_p")).cast("long").alias(position)] if position else []
    out = joined.select(key, *[F.col(c) for c in carry], *extra, cnt.cast("long").alias("cnt"),
                        (total / F.when(nn > 0, nn)).alias("avg_" + value))
    return out
