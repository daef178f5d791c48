"""File sources: literal rows, text lines with line numbers, and headerless sensor CSV.

Schemas are always given, never inferred from data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamkit.sources.lines import number_lines, split_lines
from streamkit.sources.tables import SENSOR_CSV_SCHEMA


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str = SENSOR_CSV_SCHEMA) -> DataFrame:
    """A relation of literal records (for small reference inputs and tests)."""
    return spark.createDataFrame(list(rows), schema)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, value)`` for every line of the text files below ``path``."""
    return number_lines(split_lines(spark.read, path)).select("file_name", "line_no", "value")


def sensor_csv(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Typed ``(id, ts, temperature)`` from headerless CSV with the fixed schema.

    Malformed rows become nulls (permissive mode); the line rule of
    :mod:`streamkit.operators.parse` is the strict alternative.  With
    ``view`` the table is also registered for SQL.
    """
    df = (spark.read.schema(SENSOR_CSV_SCHEMA).option("header", "false").option("mode", "PERMISSIVE")
          .csv(path))
    if view:
        df.createOrReplaceTempView(view)
    return df


def sensor_csv_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Streaming form of :func:`sensor_csv` over a landing folder."""
    return (spark.readStream.schema(SENSOR_CSV_SCHEMA).option("header", "false")
            .option("maxFilesPerTrigger", str(max_files_per_trigger)).csv(path))
