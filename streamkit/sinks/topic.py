"""Topic sink: publish ``(key, value)`` text messages.

With Spark's Kafka connector on the class path the rows go to a topic; the
same rows can also land as JSON files, which is how the payloads are checked
when no broker is at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_messages(df: DataFrame, value: str = "value", key: str | None = None) -> DataFrame:
    """Shape rows as topic messages: string ``key`` (may be null) and ``value``."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), F.col(value).cast("string").alias("value"))


def publish(df: DataFrame, brokers: str, topic: str, value: str = "value", key: str | None = None) -> None:
    """Write the messages to a Kafka topic (batch)."""
    (to_messages(df, value, key).write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())


def publish_files(df: DataFrame, path: str, value: str = "value", key: str | None = None,
                  mode: str = "append") -> None:
    """Write the messages as JSON lines, one object per message."""
    to_messages(df, value, key).write.mode(mode).json(path)
