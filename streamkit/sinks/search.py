"""Search-index sink: documents as bulk NDJSON, appended or replaced by id.

The bulk format pairs an action line with a source line.  Without a document
id every document is appended; with one (``_id``), a later document replaces
the earlier one, which is how keyed results stay current in the index.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bulk_lines(df: DataFrame, fields: Sequence[str], id_col: str | None = None, index: str = "sensor") -> DataFrame:
    """Two NDJSON lines per document: the action and the document itself (column ``value``)."""
    meta: Column = F.struct(F.lit(index).alias("_index"), F.col(id_col).cast("string").alias("_id")) \
        if id_col else F.struct(F.lit(index).alias("_index"))
    action = F.to_json(F.struct(meta.alias("index")))
    source = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return df.select(F.explode(F.array(action, source)).alias("value"))


def write_bulk_files(df: DataFrame, path: str, fields: Sequence[str], id_col: str | None = None,
                     index: str = "sensor", mode: str = "append") -> None:
    """Write bulk request bodies as text files, one per partition."""
    bulk_lines(df, fields, id_col, index).write.mode(mode).text(path)


def send_bulk(df: DataFrame, client_factory: Callable[[], object], fields: Sequence[str],
              id_col: str | None = None, index: str = "sensor", batch_size: int = 1000) -> None:
    """Post bulk bodies per partition through ``client_factory().bulk(body: str)``."""
    lines = bulk_lines(df, fields, id_col, index)

    def send(rows):
        client = client_factory()
        buf = []
        for r in rows:
            buf.append(r["value"])
            if len(buf) >= 2 * batch_size:
                client.bulk("\n".join(buf) + "\n")
                buf = []
        if buf:
            client.bulk("\n".join(buf) + "\n")

    lines.foreachPartition(send)
