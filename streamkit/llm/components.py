"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.session import written

LINKS_PER_TASK = 500_000


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected to, for each node of ``links(a, b)``.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its least one, then its smaller ones.  Chains shorten by a factor each time, so even long
    ones end after a few rounds.  Minima are combined before the shuffle and joined back,
    so a node with very many neighbours isn't gathered anywhere.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    tasks = 8 + edges.count() // LINKS_PER_TASK  # few links don't need all shuffle partitions
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = written(large.coalesce(tasks), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(small.union(least).distinct().coalesce(tasks), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").bitwiseAND(0xFFFFFFFF))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = now
