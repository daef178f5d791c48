"""Routing: split a stream by label, side outputs and merging of differently shaped streams.

A split labels each row with the routes a selector returns; a side output
tags each row with the output it goes to.  Both are columns, so one pass over
the data feeds every output, and a writer partitioned by the label lands
each route in its own folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_labels(df: DataFrame, selector: Column, out: str = "route") -> DataFrame:
    """One row per (row, label) for a selector returning an array of labels."""
    return df.withColumn(out, F.explode(selector))


def high_low_selector(value: Column | str, threshold: float) -> Column:
    """``["High"]`` above ``threshold``, else ``["Low"]`` (the threshold itself is Low)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.array(F.when(v > F.lit(threshold), F.lit("High")).otherwise(F.lit("Low")))


def side_output_tag(value: Column | str, threshold: float, main: str = "main", side: str = "low-temp") -> Column:
    """``main`` at or above ``threshold``, else the side output's tag."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v >= F.lit(threshold), F.lit(main)).otherwise(F.lit(side))


def select_route(df: DataFrame, label: str, out: str = "route") -> DataFrame:
    """The sub-stream of one label."""
    return df.filter(F.col(out) == F.lit(label))


def co_map_union(left: DataFrame, right: DataFrame, left_map: Sequence[Column],
                 right_map: Sequence[Column]) -> DataFrame:
    """Map two differently shaped inputs to one shape and merge them (duplicates kept)."""
    return left.select(*left_map).unionByName(right.select(*right_map))


def labelled_union(parts: dict[str, DataFrame], label: str = "label") -> DataFrame:
    """Put several results into one output under a label column."""
    frames = [df.withColumn(label, F.lit(name)) for name, df in parts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
