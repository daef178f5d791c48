"""Jobs over the sensor topic: each (topic, partition, offset) counts once despite redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.numbers import java_double_string
from streamkit.functions.timefn import window_end_seconds
from streamkit.operators.parse import valid_readings
from streamkit.plans.common import WINDOW_SECONDS
from streamkit.plans.landed_lines import LINE_RULE_CTE
from streamkit.sources.tables import read_messages
from streamkit.sources.topic import distinct_records


def _valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = read_messages(spark, data_dir).select("topic", "partition", "offset", "msg_ts", "value")
    return valid_readings(distinct_records(msgs))


_DISTINCT_RECORDS = "(SELECT DISTINCT topic, \"partition\", \"offset\", value FROM sensor_messages)"


def topic_filter_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic to topic: sensor_1 records re-published as ``id,temperature`` CSV."""
    v = _valid_records(spark, data_dir).filter(F.col("id") == F.lit("sensor_1"))
    return v.select("partition", "offset", "id", "temperature",
                    F.concat(F.col("id"), F.lit(","), java_double_string("temperature")).alias("value"))


def sensor_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final contents of the keyed count table: records per parsed sensor id."""
    v = _valid_records(spark, data_dir)
    return v.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))


RECORDS_PER_ID_SQL = LINE_RULE_CTE.format(source=_DISTINCT_RECORDS) + """
SELECT f1 AS id, count(*) AS cnt FROM parsed WHERE ok GROUP BY f1
"""


def topic_window_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id and 15 s event-time window: record count and mean temperature (nothing dropped as late)."""
    v = _valid_records(spark, data_dir).withColumn("window_end", window_end_seconds("ts", WINDOW_SECONDS))
    return (v.groupBy("id", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")))


RECORDS_15S_WINDOW_COUNT_AVG_SQL = LINE_RULE_CTE.format(source=_DISTINCT_RECORDS) + """
SELECT f1 AS id, t_ts - ((t_ts % 15) + 15) % 15 + 15 AS window_end, count(*) AS cnt, avg(t_temp) AS avg_temp
FROM parsed WHERE ok GROUP BY ALL
"""
