"""Late rows on a stream: tag every row against the query's watermark and route it.

Spark's windowed aggregation silently ignores rows behind the watermark.  To
send them to a side output instead, rows pass through a keyed state function
under ``NoTimeout``: it still receives late rows, and it can read the
watermark of the current micro-batch.  Each row is tagged ``on_time`` (its
window has not closed), ``late_ok`` (closed, but within the allowed
lateness) or ``dropped``; ``foreachBatch`` then writes the side output and the
main output from one pass.  The watermark advances per micro-batch, so with
one arrival per batch the tags equal the table form's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamkit.streaming.batches import write_batch

TAGGED_SCHEMA = "seq long, sensor_id string, ts long, temperature double, window_end long, class string"


def tag_lateness_stream(stream: DataFrame, size: int, delay_seconds: int, lateness: int) -> DataFrame:
    """Tag each reading of ``stream`` (seq, sensor_id, ts, temperature) with its lateness class."""
    def tag(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm_ms = state.getCurrentWatermarkMs()
        wm = wm_ms // 1000 if wm_ms and wm_ms > 0 else None
        for pdf in pdfs:
            end = pdf["window_end"].to_numpy()
            if wm is None:
                cls = np.full(len(pdf), "on_time", dtype=object)
            else:
                cls = np.where(wm < end, "on_time", np.where(wm < end + lateness, "late_ok", "dropped"))
            yield pdf.assign(**{"class": cls})[
                ["seq", "sensor_id", "ts", "temperature", "window_end", "class"]]

    # The state is unused; keys of sensor and window spread a hot sensor over tasks.
    end = F.col("ts") - F.pmod("ts", F.lit(size)) + size
    timed = stream.withColumn("window_end", end).withColumn("_rt", F.timestamp_seconds("ts")).withWatermark("_rt", f"{int(delay_seconds)} seconds")
    return timed.groupBy("sensor_id", "window_end").applyInPandasWithState(
        tag, TAGGED_SCHEMA, "unused int", "append", GroupStateTimeout.NoTimeout)


def run_late_routing(spark: SparkSession, stream: DataFrame, size: int, delay_seconds: int, lateness: int,
                     main_dir: str, late_dir: str, checkpoint: str) -> None:
    """Write accepted rows (on time or late within the lateness) and dropped rows to separate outputs."""
    def route(df: DataFrame, batch_id: int) -> None:
        tagged = df.persist()
        try:
            write_batch(tagged.filter(F.col("class") != "dropped"), main_dir, batch_id)
            write_batch(tagged.filter(F.col("class") == "dropped").drop("class"), late_dir, batch_id)
        finally:
            tagged.unpersist()

    q = (tag_lateness_stream(stream, size, delay_seconds, lateness).writeStream.foreachBatch(route)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
