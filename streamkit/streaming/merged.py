"""State that is merged from small additions, for very many keys.

Each micro-batch writes only what it adds.  The state before a batch is the merge of all earlier
additions; now and then they are written out merged, so that a batch never reads many of them.
Batches that run again read the same additions and replace their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.streaming.batches import BATCH_COL, read_batches, write_batch

#: Additions between two merged copies.
MERGE_EVERY = 20


@dataclass(frozen=True)
class Merged:
    """A table below ``folder`` with one row per value of ``keys``; ``merge`` combines the other columns."""

    folder: str
    schema: str
    keys: Sequence[str]
    merge: dict[str, Callable[[str], Column]]
    every: int = MERGE_EVERY

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*(f(c).alias(c) for c, f in self.merge.items()))

    def before(self, spark: SparkSession, batch_id: int, keep: Column | None = None) -> DataFrame:
        """The state that batches before ``batch_id`` left, of the keys that ``keep`` selects."""
        copied = batch_id // self.every * self.every - 1  # the last batch that wrote a merged copy
        parts = read_batches(spark, f"{self.folder}/added", f"{self.schema}, {BATCH_COL} int", keep_batch=True).where(
            (F.col(BATCH_COL) > copied) & (F.col(BATCH_COL) < batch_id)).drop(BATCH_COL)
        if copied >= 0:
            parts = parts.unionByName(spark.read.parquet(f"{self.folder}/merged/{BATCH_COL}={copied}"))
        return self._merged(parts if keep is None else parts.where(keep))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Merge ``rows`` into the state; at most one row per key is written."""
        write_batch(self._merged(rows), f"{self.folder}/added", batch_id)
        if (batch_id + 1) % self.every == 0:
            spark = rows.sparkSession
            added = spark.read.parquet(f"{self.folder}/added/{BATCH_COL}={batch_id}")
            write_batch(self._merged(self.before(spark, batch_id).unionByName(added)), f"{self.folder}/merged", batch_id)


class Delivered:
    """Numbers that have been delivered, one bit each, so that a redelivery is recognised at any time.

    ``number`` identifies a record, alone or within ``within``.
    """

    def __init__(self, folder: str, number: str, within: dict[str, str] | None = None) -> None:
        self.number, self.within = number, list(within or {})
        typed = "".join(f"`{c}` {t}, " for c, t in (within or {}).items())
        self.bits = Merged(folder, f"{typed}_range long, _bits binary", [*self.within, "_range"], {"_bits": F.bitmap_or_agg})

    def new(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row per number of ``batch`` that no earlier batch delivered.

        Only the bits of number ranges that the batch touches are read.
        """
        rows = batch.dropDuplicates([*self.within, self.number]).withColumn("_range", F.bitmap_bucket_number(self.number))
        low, high = rows.agg(F.min("_range"), F.max("_range")).first()
        if low is None:
            return rows.drop("_range")
        known = self.bits.before(batch.sparkSession, batch_id, F.col("_range").between(low, high))
        place = F.bitmap_bit_position(self.number)
        byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        seen = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
        return rows.join(known, [*self.within, "_range"], "left").where(~seen).drop("_range", "_bits")

    def add(self, new: DataFrame, batch_id: int) -> None:
        """Remember the numbers of ``new``."""
        ranged = new.groupBy(*self.within, F.bitmap_bucket_number(self.number).alias("_range"))
        self.bits.add(ranged.agg(F.bitmap_construct_agg(F.bitmap_bit_position(self.number)).alias("_bits")), batch_id)
