"""Topic records: one record per (topic, partition, offset) despite redelivery.

After consumer restarts a topic hands out runs of records again.  The
record's coordinates identify it, so deduplicating on them keeps each record
once.  ``read_topic_stream`` wraps Spark's Kafka source for deployments that
have the connector on the class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(messages: DataFrame) -> DataFrame:
    """Keep each (topic, partition, offset) once; redelivered copies are identical."""
    return messages.dropDuplicates(RECORD_KEY)


def read_topic_stream(spark: SparkSession, brokers: str, topic: str,
                      starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to ``topic`` and expose the records in the same shape as the table form."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        F.col("topic"), F.col("partition"), F.col("offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )
