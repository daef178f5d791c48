"""Keyed upserts: replace rows by key, insert new keys, keep the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(updates: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The last update per key by ``order``: what a sequence of upserts leaves behind."""
    cols = [c for c in updates.columns if c not in keys]
    last = F.max_by(F.struct(*cols), F.col(order)).alias("_last")
    return updates.groupBy(*keys).agg(last).select(*keys, "_last.*")


def upsert_rows(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Contents of ``target`` after upserting ``updates`` (one row per key) into it.

    Rows of keys present in ``updates`` are replaced, new keys are inserted,
    all other rows stay as they are.  Running it again with the same updates
    gives the same table.
    """
    keys = list(keys)
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def write_upsert_snapshot(target: DataFrame, updates: DataFrame, keys: Sequence[str], out_path: str) -> None:
    """Write the upserted table as a new Parquet snapshot at ``out_path``."""
    upsert_rows(target, updates, keys).write.mode("overwrite").parquet(out_path)
