"""Readers for the sensor tables, with fixed schemas.

Each reader takes the folder that holds the tables, so the same job runs on
any copy of the data.  Column pruning and filter pushdown reach the Parquet
scan because nothing here selects more than the caller uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

SENSOR_TEMP_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])

#: Changes of the temperature difference at which a sensor alerts.
LIMITS_SCHEMA = T.StructType([
    T.StructField("change_no", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("max_change", T.DoubleType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

#: The sensor record as it travels through CSV files and messages.
SENSOR_CSV_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with an explicit schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings in arrival order ``seq``: seq, sensor_id, ts (epoch s), temperature, ingest_ts."""
    return read_table(spark, data_dir, "sensor_readings", READINGS_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the sensor topic as a consumer received them, redeliveries included."""
    return read_table(spark, data_dir, "sensor_messages", MESSAGES_SCHEMA)


def read_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of landed headerless CSV files: file_name, line_no, value."""
    return read_table(spark, data_dir, "sensor_lines", LINES_SCHEMA)


def read_word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of free-text files: file_name, line_no, value."""
    return read_table(spark, data_dir, "word_lines", LINES_SCHEMA)


def read_sensor_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contents of the latest-temperature target: id, temp."""
    return read_table(spark, data_dir, "sensor_temp", SENSOR_TEMP_SCHEMA)
