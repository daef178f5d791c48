"""Sinks: payloads and write-read round trips (no external services involved)."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from streamkit.sinks.files import write_headerless_csv, write_labelled
from streamkit.sinks.jdbc import merge_statement
from streamkit.sinks.kv import write_hash
from streamkit.sinks.search import bulk_lines
from streamkit.sinks.topic import to_messages


class FileHashClient:
    """A stand-in key-value client made up for the test: appends every HSET to a file."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, f"hset-{os.getpid()}-{id(self)}.jsonl")

    def hset(self, name, mapping):
        with open(self.path, "a") as fh:
            fh.write(json.dumps({"hash": name, "mapping": mapping}) + "\n")


def test_hash_sink_writes_every_field(spark):
    folder = tempfile.mkdtemp(prefix="kv-")
    rows = [("sensor_temp", f"sensor_{i}", f"{i}.5") for i in range(40)]
    df = spark.createDataFrame(rows, "hash string, field string, value string").repartition(3)
    write_hash(df, lambda: FileHashClient(folder), batch_size=7)
    seen = {}
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        for line in open(path):
            rec = json.loads(line)
            for k, v in rec["mapping"].items():
                seen[(rec["hash"], k)] = v
    assert seen == {(h, f): v for h, f, v in rows}


def test_bulk_documents_and_messages(spark):
    docs = spark.createDataFrame([(1, "sensor_1", "35.8", "1547718199")], "seq long, id string, temp string, ts string")
    lines = [r.value for r in bulk_lines(docs, ["id", "temp", "ts"]).collect()]
    assert [json.loads(x) for x in lines] == [{"index": {"_index": "sensor"}},
                                              {"id": "sensor_1", "temp": "35.8", "ts": "1547718199"}]
    keyed = [json.loads(r.value) for r in bulk_lines(docs, ["id", "temp"], id_col="id").collect()]
    assert keyed[0] == {"index": {"_index": "sensor", "_id": "sensor_1"}}
    msgs = to_messages(docs.selectExpr("id", "temp AS value"), key="id").collect()
    assert [(m.key, m.value) for m in msgs] == [("sensor_1", "35.8")]


def test_merge_statement():
    sql = merge_statement("sensor_temp", "sensor_temp_staging", ["id"], ["id", "temp"])
    assert sql.startswith("MERGE INTO sensor_temp t USING sensor_temp_staging s ON (t.id = s.id)")
    assert "UPDATE SET temp = s.temp" in sql and "INSERT (id, temp) VALUES (s.id, s.temp)" in sql


def test_headerless_csv_and_labelled_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame([("sensor_1", 2, 13.0625)], "id string, ts_cnt long, temp_avg double")
    write_headerless_csv(df, os.path.join(folder, "csv"))
    text = "".join(open(p).read() for p in glob.glob(os.path.join(folder, "csv", "*.csv")))
    assert text.strip() == "sensor_1,2,13.0625"
    lab = spark.createDataFrame([("length", "a"), ("prefix", "b")], "label string, value string")
    write_labelled(lab, os.path.join(folder, "lab"))
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(folder, "lab", "label=*"))) == \
        ["label=length", "label=prefix"]
