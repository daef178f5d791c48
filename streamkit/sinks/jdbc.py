"""JDBC upsert sink: stage the batch, then one set-based update-or-insert.

Per-row ``UPDATE`` then ``INSERT`` round trips do not scale.  Instead each
batch is reduced to one row per key, bulk-written to a staging table with
``write.jdbc``, and merged into the target by a single statement the caller
supplies for the database at hand (``MERGE``, ``INSERT ... ON CONFLICT`` and
so on).  Replaying a batch stages the same rows and merges them again, which
leaves the target unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def merge_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """A standard SQL ``MERGE`` of ``staging`` into ``target`` on ``keys``."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def upsert_jdbc(df: DataFrame, url: str, target: str, keys: Sequence[str], properties: dict,
                staging: str | None = None, statement: str | None = None,
                column_types: str | None = None) -> None:
    """Upsert ``df`` (one row per key) into ``target`` over JDBC.

    Credentials come from ``properties``; nothing is hard-coded.
    """
    staging = staging or f"{target}_staging"
    writer = df.write.mode("overwrite")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, staging, properties=properties)
    sql = statement or merge_statement(target, staging, keys, df.columns)
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(sql)
        stmt.close()
    finally:
        conn.close()


def upsert_stream_jdbc(stream: DataFrame, url: str, target: str, keys: Sequence[str], order: str,
                       properties: dict, checkpoint: str, **kwargs):
    """Streaming form: each micro-batch keeps the last row per key and upserts it."""
    from streamkit.sinks.table import latest_per_key

    def batch(df: DataFrame, epoch_id: int) -> None:
        upsert_jdbc(latest_per_key(df, keys, order).drop(order) if order in df.columns else df,
                    url, target, keys, properties, **kwargs)

    return (stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .outputMode("update").start())
