"""One search document per sensor, kept up to date from a stream that may deliver readings again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.streaming.batches import write_batch
from streamkit.streaming.merged import Delivered, Merged


def run_documents(stream: DataFrame, folder: str, checkpoint: str, send: Callable[[DataFrame], None] | None = None) -> None:
    """Write the documents (``id``, ``cnt``, ``avg_temp``) that changed, a batch at a time, below ``folder``.

    Each ``seq`` counts once, however often and whenever it is delivered.  ``send`` also gets
    each batch's documents, for an index that replaces them by id; after a failure
    it may get the same ones again.
    """
    delivered = Delivered(f"{folder}/state/delivered", "seq")
    totals = Merged(f"{folder}/state/totals", "id string, cnt long, total double, known long", ["id"],
                    {"cnt": F.sum, "total": F.sum, "known": F.sum})

    def process(df: DataFrame, batch_id: int) -> None:
        new = delivered.new(df.select("seq", F.col("sensor_id").alias("id"), "temperature"), batch_id).persist()
        try:
            added = new.groupBy("id").agg(F.count("*").alias("cnt"), F.sum("temperature").alias("total"),
                                          F.count("temperature").alias("known"))
            before = totals.before(df.sparkSession, batch_id).join(added.select("id"), "id", "left_semi")
            now = before.unionByName(added).groupBy("id").agg(*(F.sum(c).alias(c) for c in ("cnt", "total", "known")))
            documents = now.select("id", "cnt", F.try_divide("total", "known").alias("avg_temp"))
            write_batch(documents, f"{folder}/documents", batch_id)
            if send:
                send(documents)
            totals.add(added, batch_id)
            delivered.add(new, batch_id)
        finally:
            new.unpersist()

    (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
