"""Spark session helpers.

Jobs run inside whatever session the caller gives them.  ``get_session`` is a
convenience for command-line runs and tests: it pins the session time zone to
UTC (all event times are epoch based), enables adaptive execution and keeps
the web UI off.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Task counts for listing folders and for shuffles, streaming state included.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"


def get_session(master: str | None = None, app_name: str = "streamkit",
                shuffle_partitions: int | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session or build one with sensible defaults; ``conf`` may hold static settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def few_tasks(spark: SparkSession, *settings: str) -> Iterator[None]:
    """Hold the task counts in ``settings`` at what the cluster runs at once.

    For much work in small pieces, such as a task per folder, where starting tasks takes longer than their work.
    """
    before = {name: spark.conf.get(name) for name in settings}
    for name, count in before.items():
        spark.conf.set(name, min(int(count), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        for name, count in before.items():
            spark.conf.set(name, count)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    may leave it unset: it then gets a private folder, recorded in the
    session so later calls agree on it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that driver and executors share")
        root = tempfile.mkdtemp(prefix="streamkit-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` stored as Parquet under the checkpoint root and read back.

    Cuts the lineage: a lost executor rereads the files instead of repeating
    the work before them, and later plans see the table's real size.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
