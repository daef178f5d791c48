"""Key-value hash sink: ``HSET hash field value`` with the last write winning.

Rows ``(hash, field, value)`` are written partition by partition through a
client built on the executor.  The client needs one method,
``hset(hash, mapping)``; a Redis client fits.  Since the job already reduced
to the last value per field, replaying a batch writes the same values again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def write_hash(df: DataFrame, client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """Set every ``(hash, field, value)`` row through ``client_factory()`` clients, per partition."""
    def send(rows):
        client = client_factory()
        try:
            pending: dict = {}
            for row in rows:
                pending.setdefault(row["hash"], {})[row["field"]] = row["value"]
                if sum(len(v) for v in pending.values()) >= batch_size:
                    for h, mapping in pending.items():
                        client.hset(h, mapping=mapping)
                    pending = {}
            for h, mapping in pending.items():
                client.hset(h, mapping=mapping)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.select("hash", "field", "value").foreachPartition(send)
