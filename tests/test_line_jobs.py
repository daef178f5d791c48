"""Jobs over landed lines and topic records against the per-record line rule."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from streamkit.plans import landed_lines, topic
from tests import models


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_line_rule(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    got = landed_lines.ingest_sensor_files(spark, path).collect()
    raw = spark.read.parquet(f"{path}/sensor_lines.parquet").collect()
    values = {(r.file_name, r.line_no): r.value for r in raw}
    assert len(got) == len(values)
    for r in got:
        exp = models.line_rule(values[(r.file_name, r.line_no)])
        assert (exp is not None) == r.ok
        if exp:
            assert (r.id, r.ts, r.temperature) == exp
        else:
            assert r.reason


def test_relay_and_topic_text(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    relay = landed_lines.relay_readings_to_topic(spark, path).collect()
    raw = {(r.file_name, r.line_no): r.value for r in spark.read.parquet(f"{path}/sensor_lines.parquet").collect()}
    expected = {}
    for k, v in raw.items():
        p = models.line_rule(v)
        if p:
            expected[k] = f"SensorReading{{id='{p[0]}', timestamp={p[1]}, temperature={models.java_double(p[2])}}}"
    assert {(r.file_name, r.line_no): r.value for r in relay} == expected

    msgs = spark.read.parquet(f"{path}/sensor_messages.parquet").collect()
    records = {}
    for m in msgs:
        records[(m.topic, m.partition, m.offset)] = m.value
    want = set()
    for (t, part, off), v in records.items():
        p = models.line_rule(v)
        if p and p[0] == "sensor_1":
            want.add((part, off, p[0], p[2], f"{p[0]},{models.java_double(p[2])}"))
    got = {tuple(r) for r in topic.topic_filter_relay(spark, path).collect()}
    assert got == want


def test_basic_transforms_labelled(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    out = landed_lines.basic_transforms_labelled(spark, path)
    raw = spark.read.parquet(f"{path}/sensor_lines.parquet").collect()
    got = {(r.label, r.file_name, r.line_no, r.pos, r.value) for r in out.collect()}
    want = {("length", r.file_name, r.line_no, 0, str(models.utf16_len(r.value))) for r in raw}
    want |= {("fields", r.file_name, r.line_no, i, f) for r in raw for i, f in enumerate(models.java_split(r.value, ","))}
    want |= {("prefix", r.file_name, r.line_no, 0, r.value) for r in raw if r.value.startswith("sensor_1")}
    assert got == want and out.count() == len(want)
