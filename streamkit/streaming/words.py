"""Running word counts on a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.operators.words import running_word_count, word_count
from streamkit.streaming.batches import write_batch
from streamkit.streaming.merged import Merged


def run_word_counts(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """For every word occurrence, how often the word has occurred so far, in ``occurrences`` below ``folder``.

    ``stream`` holds ``file_name``, ``line_no`` and ``value``; batches come in file and line
    order.  A batch writes counts of its own words only.
    """
    counts = Merged(f"{folder}/state/counts", "word string, cnt long", ["word"], {"cnt": F.sum})

    def process(df: DataFrame, batch_id: int) -> None:
        lines = df.persist()
        try:
            added = word_count(lines)
            before = counts.before(df.sparkSession, batch_id).withColumnRenamed("cnt", "_before")
            # A frequent word is on many rows here and on one there: Spark splits such a join at run time.
            rows = running_word_count(lines).join(before, "word", "left")
            write_batch(rows.select("file_name", "line_no", "pos", "word", (F.col("cnt") + F.coalesce("_before", F.lit(0))).alias("cnt")),
                        f"{folder}/occurrences", batch_id)
            counts.add(added, batch_id)
        finally:
            lines.unpersist()

    (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
