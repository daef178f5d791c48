"""Stream jobs whose state is a set of tables.

A step takes a batch and the state before it, and returns outputs and the state after it.  Outputs
and state of a batch go into folders named by the batch, and the next batch reads the state from
there.  A batch that runs again after a failure therefore starts from the same state and replaces
what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.streaming.batches import BATCH_COL, read_batches, write_batch

Tables = dict[str, DataFrame]
Step = Callable[[DataFrame, Tables], tuple[Tables, Tables]]
DONE = "done"


def state_after(spark: SparkSession, schemas: Mapping[str, str], folder: str, batch_id: int) -> Tables:
    """The state tables as ``batch_id`` left them; empty before the first batch."""
    if batch_id < 0:
        return {name: spark.createDataFrame([], schema) for name, schema in schemas.items()}
    return {name: spark.read.schema(schema).parquet(f"{folder}/state/{name}/{BATCH_COL}={batch_id}")
            for name, schema in schemas.items()}


def latest_state(spark: SparkSession, schemas: Mapping[str, str], folder: str) -> Tables:
    """The state tables after the last batch that was written whole."""
    last = read_batches(spark, f"{folder}/state/{DONE}", f"{BATCH_COL} int", keep_batch=True).agg(F.max(BATCH_COL)).first()[0]
    return state_after(spark, schemas, folder, -1 if last is None else last)


def run_steps(stream: DataFrame, step: Step, schemas: Mapping[str, str], folder: str, checkpoint: str) -> None:
    """Take up all that has arrived, then stop; outputs and state go below ``folder``."""
    def process(df: DataFrame, batch_id: int) -> None:
        rows = df.persist()
        try:
            outputs, state = step(rows, state_after(df.sparkSession, schemas, folder, batch_id - 1))
            for name, table in outputs.items():
                write_batch(table, f"{folder}/{name}", batch_id)
            for name, table in state.items():
                write_batch(table, f"{folder}/state/{name}", batch_id)
            write_batch(df.sparkSession.range(1), f"{folder}/state/{DONE}", batch_id)
        finally:
            rows.unpersist()

    (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
