"""Sharding a corpus into parts of near-equal bytes with sampled splitters.

Records are ordered by a 63-bit key, the hash of the text followed by the hash
of the identifier, so copies of a text lie next to each other and yet a text
with millions of copies can be cut.  A sample drawn in proportion to record size
gives quantile boundaries, which deal the records into ranges of similar bytes.
The ranges are then measured exactly, ranges with too many rows for one task
are subdivided, and the running size before each range tells every record its
place in the whole order.  Equal stretches of that order become the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.session import written

SHARDS = 24
RANGES_PER_SHARD = 8
SAMPLES_PER_RANGE = 64
ROWS_PER_TASK = 1_000_000


def quantiles(samples: list[tuple[int, float]], parts: int) -> list[int]:
    """Keys that cut the weighted samples into ``parts`` stretches of equal weight."""
    total, seen, cuts = sum(w for _, w in samples), 0.0, []
    for key, weight in sorted(samples):
        seen += weight
        while len(cuts) < parts - 1 and seen >= total * (len(cuts) + 1) / parts:
            cuts.append(key)
    return sorted(set(cuts))


def range_of(key: Column, cuts: list[int], first: int = 0) -> Column:
    """Number of cuts at or below ``key``, found by halving."""
    if not cuts:
        return F.lit(first)
    mid = len(cuts) // 2
    return (F.when(key < cuts[mid], range_of(key, cuts[:mid], first))
            .otherwise(range_of(key, cuts[mid + 1:], first + mid + 1)))


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                   rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal documents into ``shards`` parts whose bytes differ by about one document.

    Returns one row per input row: ``id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``shard`` from 0 and ``slot``, a number without gaps within the
    shard.  A null text has no bytes.  Repeated rows each get a slot of their own; a
    null id is an id like any other.  With fewer documents than shards some shards stay
    empty, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = (F.shiftleft(F.xxhash64(text).bitwiseAND(0xFFFFFFFF), 31)
           .bitwiseOR(F.xxhash64(F.col(id_col)).bitwiseAND(0x7FFFFFFF)))
    records = written(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key")), "records")
    total = records.agg(F.sum("size")).first()[0] or 1

    ranges = shards * RANGES_PER_SHARD
    expected = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / total)
    draw = F.pmod(F.xxhash64("key", "size"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    samples = records.where(draw < expected).select("key", F.greatest(expected, F.lit(1.0))).collect()
    records = records.withColumn("range", range_of(F.col("key"), quantiles([tuple(s) for s in samples], ranges)))

    crowded = records.groupBy("range").count().where(F.col("count") > rows_per_task).collect()
    parts = F.lit(1)
    for r in crowded:
        parts = F.when(F.col("range") == r["range"], -(-r["count"] // rows_per_task)).otherwise(parts)
    records = records.withColumn("part", F.pmod(F.col("key"), parts))

    earlier = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (records.groupBy("range", "part").agg(F.sum("size").alias("b"), F.count("*").alias("n"))
              .select("range", "part", F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("range", "part").orderBy("key", "id", "size")
    middle = F.expr("2 * (bytes_before + through) - size")
    placed = written(
        records.join(starts, ["range", "part"])
        .withColumn("through", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("place", F.col("rows_before") + F.row_number().over(inside) - 1)
        .select("id", "size", "text_crc32", "place",
                F.floor(middle * F.lit(shards) / F.lit(2 * total)).cast("int").alias("shard")), "placed")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, 24 shards of near-equal bytes."""
    return shard_by_bytes(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
