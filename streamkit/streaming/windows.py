"""Event-time windowed aggregates on streams with Spark's watermark.

``withWatermark`` bounds the state: once the watermark passes a window's end
plus the delay, the window's state is dropped, and rows older than the
watermark are ignored.  In update mode every micro-batch emits the windows
it changed, so a downstream table upserted by ``(key, window_end)`` stays
current as windows fire and refire; in append mode each window is emitted
once, when it closes.

Spark advances the watermark once per micro-batch, while the table forms in
:mod:`streamkit.operators.watermark` judge each row against the rows before
it; with one row per batch the two agree, with larger batches the stream
keeps slightly more late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.streaming.batches import batch_writer


def windowed_count_avg(stream: DataFrame, key: str, ts_seconds: str, value: str, size: int,
                       delay_seconds: int) -> DataFrame:
    """Streaming ``(key, window_end, cnt, avg_temp)`` per key and tumbling event-time window."""
    rt = F.timestamp_seconds(F.col(ts_seconds))
    agg = (stream.withColumn("_rt", rt).withWatermark("_rt", f"{int(delay_seconds)} seconds")
           .groupBy(F.col(key), F.window("_rt", f"{int(size)} seconds").alias("_w"))
           .agg(F.count(F.lit(1)).alias("cnt"), F.avg(value).alias("avg_temp")))
    return agg.select(key, F.unix_seconds(F.col("_w.end")).alias("window_end"), "cnt", "avg_temp")


def run_window_upserts(spark: SparkSession, stream: DataFrame, key: str, ts_seconds: str, value: str, size: int,
                       delay_seconds: int, out_dir: str, checkpoint: str, output_mode: str = "update") -> None:
    """Write the windows' update changelog (or, in append mode, closed windows) idempotently per batch."""
    q = (windowed_count_avg(stream, key, ts_seconds, value, size, delay_seconds)
         .writeStream.outputMode(output_mode).foreachBatch(batch_writer(out_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
