"""File sinks: headerless CSV and one output partitioned by label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_headerless_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None,
                         mode: str = "append") -> None:
    """Append rows as headerless CSV; columns are matched by position, so order them first."""
    out = df.select(*columns) if columns else df
    out.write.mode(mode).option("header", "false").csv(path)


def write_labelled(df: DataFrame, path: str, label: str = "label", fmt: str = "parquet",
                   mode: str = "overwrite") -> None:
    """Write one output with a folder per label value."""
    df.write.mode(mode).partitionBy(label).format(fmt).save(path)


def stream_headerless_csv(df: DataFrame, path: str, checkpoint: str, columns: Sequence[str] | None = None,
                          trigger_once: bool = True):
    """Append a streaming result as headerless CSV files; the file sink's log makes it exactly-once."""
    out = df.select(*columns) if columns else df
    w = out.writeStream.format("csv").option("header", "false").option("path", path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()
