"""Exactly-once ingest of a redelivering topic.

A topic hands out runs of records again after consumer restarts, and a
restarted query may replay its last micro-batch.  A bit per offset remembers which
records have been delivered, so a batch reads neither its predecessors' output nor more
bits than those of the offset ranges it touches.  Each batch is written into its
own folder (overwritten on replay).  The output is identical whether the
stream runs once or is stopped and restarted any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamkit.operators.parse import with_parsed
from streamkit.sources.topic import RECORD_KEY
from streamkit.streaming.batches import write_batch
from streamkit.streaming.merged import Delivered

TYPED_COLUMNS = ["topic", "partition", "offset", "msg_ts", "ok", "id", "ts", "temperature"]


def typed_records(records: DataFrame) -> DataFrame:
    """Parse each record's value by the line rule; invalid values keep ``ok`` false and null fields."""
    return with_parsed(records).select(*TYPED_COLUMNS)


def run_topic_ingest(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str,
                     quarantine_dir: str | None = None) -> None:
    """Append typed records of ``stream`` to ``out_dir`` exactly once (available-now trigger).

    ``out_dir`` holds every distinct record with ``ok`` telling valid from
    invalid; ``quarantine_dir``, when given, also receives the invalid
    records with their raw value and reason.
    """
    delivered = Delivered(f"{checkpoint.rstrip('/')}/delivered", "offset", {"topic": "string", "partition": "int"})

    def process(df: DataFrame, batch_id: int) -> None:
        fresh = delivered.new(df, batch_id)
        parsed = with_parsed(fresh).persist()
        try:
            write_batch(parsed.select(*TYPED_COLUMNS), out_dir, batch_id)
            if quarantine_dir:
                write_batch(parsed.filter("NOT ok").select(*RECORD_KEY, "value", "reason"), quarantine_dir, batch_id)
            delivered.add(parsed, batch_id)
        finally:
            parsed.unpersist()

    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
