"""Sources: literal rows, text lines with line numbers, and headerless CSV."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from streamkit.sources.declared import SENSOR_FILES, FileTable
from streamkit.sources.files import from_rows, sensor_csv, text_lines


def test_literal_rows(spark):
    df = from_rows(spark, [("sensor_1", 1547718199, 35.8), ("sensor_6", 1547718201, 15.4)])
    assert df.columns == ["id", "ts", "temperature"] and df.count() == 2


def test_text_lines_and_csv(spark):
    folder = tempfile.mkdtemp(prefix="text-src-")
    # Made-up landed file with a trailing empty line and a carriage return.
    with open(os.path.join(folder, "a.csv"), "w", newline="") as fh:
        fh.write("sensor_1,1547718199,35.8\nsensor_6,1547718201,15.4\r\n\nbad\n")
    lines = {(r.line_no, r.value) for r in text_lines(spark, folder).collect()}
    assert lines == {(1, "sensor_1,1547718199,35.8"), (2, "sensor_6,1547718201,15.4\r"), (3, ""), (4, "bad")}
    typed = sensor_csv(spark, folder, view="sensor_csv_view")
    ok = spark.sql("SELECT id, ts, temperature FROM sensor_csv_view WHERE id = 'sensor_1'").collect()
    assert [tuple(r) for r in ok] == [("sensor_1", 1547718199, 35.8)]
    assert typed.filter(F.col("ts").isNull()).count() >= 1


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def _files(texts):
    folder = tempfile.mkdtemp(prefix="lines-")
    for name, text in texts.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="", encoding="utf-8") as fh:
            fh.write(text)
    return folder


def test_lines_are_numbered_across_splits(spark, small_splits):
    # Made-up files: lines longer than a split, empty lines, no final line break, an empty file, odd names.
    texts = {"a b+c%20.txt": "".join(f"{i} {'x' * (i * 37 % 260)}\n" for i in range(80)), "sub/b.txt": "\n\n\nlast\r",
             "none.txt": "", "é.txt": "one\n"}
    folder = _files(texts)
    lines = text_lines(spark, folder)
    assert lines.rdd.getNumPartitions() > 1
    want = {(n, i + 1, v) for n, t in texts.items() if t for i, v in enumerate(t.removesuffix("\n").split("\n"))}
    rows = lines.collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_many_folders_are_listed_in_few_tasks(spark):
    folder = tempfile.mkdtemp(prefix="folders-")
    for i in range(50):
        os.mkdir(f"{folder}/{i}")
    context = spark.sparkContext
    context.setJobGroup("listing", "folders of a stream")
    SENSOR_FILES.stream(spark, folder)
    context.setJobGroup("other", "")
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= context.defaultParallelism


@pytest.mark.parametrize("table", [
    FileTable({}), FileTable({"id": "text"}), FileTable({"value": "string"}), FileTable({"a": "string"}, {"a": "1"}),
    FileTable({"a": "bigint"}, {"b": "no_such(a)"}), FileTable({"a": "bigint"}, {"b": "a +"}),
    FileTable({"a": "bigint"}, {}, ("a", "1 second")), FileTable({"a": "bigint"}, {"t": "timestamp_seconds(a)"}, ("t", "soon")),
    FileTable({"a": "bigint"}, {"t": "timestamp_seconds(a)"}, ("t", "-1 second"))])
def test_malformed_declarations_are_refused(spark, table):
    with pytest.raises(ValueError):
        table.read(spark, tempfile.mkdtemp())
