"""Event-time windows with allowed lateness, as a table of firings.

A window fires once when the watermark passes its end, over its on-time rows.
Each later row that arrives within the allowed lateness makes it fire again
with the updated contents; rows later still are dropped (and can go to a
side output).  Given the lateness class of every row, the firings are:

* one ``fired_by = -1`` firing per (key, window) with on-time rows, and
* one firing per ``late_ok`` row, ``fired_by`` = its arrival number, over the
  on-time rows plus the late rows that arrived up to it.

For an associative measure (the coldest row here) the second kind is the
on-time aggregate combined with a running aggregate over the window's late
rows, which the distributed ordered scan computes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.operators.scan import DEFAULT_BUCKET_ROWS, ordered_scan, range_buckets
from streamkit.operators.watermark import LATE_OK, ON_TIME


def coldest_firings(classified: DataFrame, key: str, order: str, time_col: str, value: str,
                    bucket_rows: int = DEFAULT_BUCKET_ROWS,
                    bucket: Column | None = None) -> DataFrame:
    """Coldest row of every firing; ties go to the earliest arrival.

    ``classified`` carries ``window_end`` and ``class`` (see
    :func:`streamkit.operators.watermark.classify_lateness`).  Output: key,
    window_end, fired_by, order, time and value columns of the chosen row.

    The on-time aggregate is an ordinary grouped minimum.  The watermark
    never decreases in arrival order, so every late row of a window arrives
    after all its on-time rows: a re-firing is the on-time minimum combined
    with the running minimum over the window's late rows, which are few, so
    only they go through the ordered scan.
    """
    best = F.struct(F.col(value).alias("v"), F.col(order).alias("o"), F.col(time_col).alias("t"))
    on_time = (classified.filter(F.col("class") == ON_TIME)
               .groupBy(key, "window_end").agg(F.min(best).alias("_on")))
    first = on_time.select(key, "window_end", F.lit(-1).cast("long").alias("fired_by"), F.col("_on").alias("_best"))
    late = classified.filter(F.col("class") == LATE_OK).withColumn("_row", best)
    b = bucket if bucket is not None else range_buckets(late, order, bucket_rows)
    late_run = ordered_scan(late, [key, "window_end"], [order], b, running={"_late": ("min", "_row")},
                            shared_shuffle=True)
    refire = (late_run.join(on_time, [key, "window_end"], "left")
              .select(key, "window_end", F.col(order).alias("fired_by"),
                      F.least(F.col("_on"), F.col("_late")).alias("_best")))
    fired = first.unionByName(refire)
    return fired.select(key, "window_end", "fired_by",
                        F.col("_best.o").alias(order), F.col("_best.t").alias(time_col),
                        F.col("_best.v").alias(value))
