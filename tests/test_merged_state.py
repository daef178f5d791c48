"""State kept as small additions, and the streams that rely on it."""

from __future__ import annotations

import dataclasses
import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from streamkit.streaming.merged import Delivered, Merged


def test_additions_and_merged_copies_give_the_same_state(spark):
    state = Merged(tempfile.mkdtemp(), "k string, n long", ["k"], {"n": F.sum}, every=2)
    total = Counter()
    for batch in range(5):
        for attempt in range(2):  # each batch runs twice
            assert {r["k"]: r["n"] for r in state.before(spark, batch).collect()} == total
            state.add(spark.createDataFrame([("a", batch), ("b", 1), ("b", 1)], "k string, n long"), batch)
        total += Counter(a=batch, b=2)
        total = Counter({"a": sum(range(batch + 1)), "b": 2 * (batch + 1)})


def test_each_number_is_new_once(spark):
    rng, seen = random.Random(4), set()
    delivered = Delivered(tempfile.mkdtemp(), "n", {"part": "string"})
    delivered.bits = dataclasses.replace(delivered.bits, every=2)
    numbers = [0, 1, 7, 8, 32767, 32768, 32769, 65536, 10**12, *range(40, 60)]
    for batch in range(5):
        rows = [(rng.choice("ab"), rng.choice(numbers)) for _ in range(30)]
        new = delivered.new(spark.createDataFrame(rows, "part string, n long"), batch).persist()
        got = [tuple(r) for r in new.collect()]
        assert set(got) == set(rows) - seen and len(got) == len(set(got))
        delivered.add(new, batch)
        seen |= set(rows)
    assert delivered.new(spark.createDataFrame([], "part string, n long"), 5).collect() == []


def _deliver(spark, parts, schema, run):
    """Deliver each part and start the job anew after it."""
    top = tempfile.mkdtemp(prefix="deliveries-")
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{top}/in")
        run(spark.readStream.schema(schema).parquet(f"{top}/in"), f"{top}/out", f"{top}/checkpoint")
    return f"{top}/out"
