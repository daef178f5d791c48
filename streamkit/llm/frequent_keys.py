"""Joins of rows with their groups that survive a key with a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds at least one in this many rows, so there can't be more of them.
MOST_FREQUENT = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, count: str) -> DataFrame:
    """Add to each row the columns of its group; a null key is a group like any other.

    ``groups`` is a stored table with one row per value of ``key`` and the number of its
    rows in ``count``.  The few most frequent keys are broadcast, so their rows
    stay where they are; all others are shuffled.
    """
    total = groups.agg(F.sum(count)).first()[0] or 0
    groups = groups.withColumnRenamed(key, "__key")
    often = F.col(count) * MOST_FREQUENT >= total
    same = F.col(key).eqNullSafe(F.col("__key"))
    frequent = F.broadcast(groups.where(often))
    rare = rows.join(frequent.select("__key"), same, "left_anti")
    return (rows.join(frequent, same)
            .unionByName(rare.join(groups.where(~often).hint("merge"), same))
            .drop("__key"))
