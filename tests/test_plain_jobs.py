"""Jobs without reference SQL, run over the tables and compared with plain Python."""

from __future__ import annotations

import datetime
import os

import pytest

from streamkit.plans import feeds, projections, sink_jobs
from tests import models


@pytest.fixture(scope="module")
def path(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def readings(spark, path):
    return {r["seq"]: r for r in spark.read.parquet(f"{path}/sensor_readings.parquet").collect()}


def _hash(text):
    h = 0
    for i in range(0, len(b := text.encode("utf-16-be")), 2):
        h = (31 * h + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
    h = (3 * h) & 0xFFFFFFFF
    return h - (1 << 32) if h >> 31 else h


def test_worker_index_names_the_task(spark, path, readings):
    rows = projections.tag_worker_index(spark, path, parallelism=3).collect()
    assert {(r["seq"], r["sensor_id"]) for r in rows} == {(s, r["sensor_id"]) for s, r in readings.items()}
    assert len(rows) == len(readings) and {r["worker"] for r in rows} == {0, 1, 2}


def test_hash_code_function(spark, path, readings):
    rows = [tuple(r) for r in projections.hash_code_udf(spark, path).collect()]
    assert sorted(rows) == sorted((s, _hash(s)) for s in {r["sensor_id"] for r in readings.values()})


def test_split_table_function(spark, path, readings):
    rows = {tuple(r) for r in projections.split_id_table_udf(spark, path).collect()}
    assert rows == {(s, r["sensor_id"], i, t, len(t)) for s, r in readings.items()
                    for i, t in enumerate(models.java_split(r["sensor_id"], "_"))}


def test_search_documents(spark, path, readings):
    rows = {r["seq"]: (r["id"], float(r["temp"]), r["ts"]) for r in sink_jobs.search_documents_append(spark, path).collect()}
    assert rows == {s: (r["sensor_id"], r["temperature"], str(r["ts"])) for s, r in readings.items() if r["temperature"] is not None}


def test_rejected_values_and_merged_readings_add_up(spark, path):
    merged = feeds.merge_reading_feeds(spark, path).groupBy().sum("messages", "lines").first()
    rejected = {}
    for r in feeds.rejected_feed_values(spark, path).collect():
        assert r["reason"]
        rejected[r["feed"]] = rejected.get(r["feed"], 0) + r["records"]
    records = spark.read.parquet(f"{path}/sensor_messages.parquet").select("topic", "partition", "offset").distinct().count()
    lines = spark.read.parquet(f"{path}/sensor_lines.parquet").count()
    assert (merged[0] + rejected["messages"], merged[1] + rejected["lines"]) == (records, lines)
    assert rejected["lines"] > 0
