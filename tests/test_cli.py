"""Jobs run from the command line, down to the system that takes their output."""

from __future__ import annotations

import glob
import json
import os
import tempfile
import uuid

from streamkit.cli import main
from streamkit.sources.tables import READINGS_SCHEMA


class FileClient:
    """A stand-in for a store's client, made up for the test: keeps every call in a file."""

    def _keep(self, record) -> None:
        with open(os.path.join(os.environ["CLIENT_FOLDER"], uuid.uuid4().hex), "w") as fh:
            json.dump(record, fh)

    def hset(self, name, mapping):
        self._keep([name, mapping])

    def bulk(self, body):
        self._keep(body)


def _kept(folder: str) -> list:
    return [json.load(open(p)) for p in glob.glob(f"{folder}/*")]


def _readings(spark, folder: str) -> str:
    rows = [(i, f"sensor_{i % 3}", 1000 + i, None if i == 7 else float(i * i), None) for i in range(9)]
    spark.createDataFrame(rows, READINGS_SCHEMA).write.mode("append").parquet(f"{folder}/sensor_readings.parquet")
    return folder


def test_outputs_reach_hash_index_and_topic(spark, monkeypatch):
    data = _readings(spark, tempfile.mkdtemp(prefix="cli-in-"))
    client = ["--client", "tests.test_cli:FileClient"]
    for job, to, options in (("latest_temp_hash", "hash", client),
                             ("search_upsert_by_key", "search", [*client, "--key", "id"])):
        kept = tempfile.mkdtemp(prefix="cli-client-")
        # Python workers take over the variable when they start, so the factory's folder goes into the session too.
        monkeypatch.setenv("CLIENT_FOLDER", kept)
        spark.sparkContext.environment["CLIENT_FOLDER"] = kept
        assert main([job, "--input", data, "--to", to, *options]) == 0
        if to == "hash":
            fields = {k: v for name, mapping in _kept(kept) for k, v in mapping.items() if name == "sensor_temp"}
            assert fields == {"sensor_0": "36.0", "sensor_1": "16.0", "sensor_2": "64.0"}
        else:
            lines = [json.loads(x) for body in _kept(kept) for x in body.splitlines()]
            assert {x["index"]["_id"] for x in lines[::2]} == {"sensor_0", "sensor_1", "sensor_2"}
            assert {x["id"]: x["cnt"] for x in lines[1::2]} == dict.fromkeys(("sensor_0", "sensor_1", "sensor_2"), 3)
    out = f"{data}/messages"
    assert main(["alerts_to_topic", "--input", data, "--to", "topic", "--output", out]) == 0
    assert spark.read.json(out).count() > 0


def test_stream_job_goes_on_where_it_ended(spark):
    folder = tempfile.mkdtemp(prefix="cli-stream-")
    command = ["count_readings", "--input", f"{folder}/in", "--output", f"{folder}/out", "--checkpoint", f"{folder}/ck"]
    for first in (0, 3):
        rows = [(first + i, "a", i, 1.0, None) for i in range(3)]
        spark.createDataFrame(rows, READINGS_SCHEMA).write.mode("append").parquet(f"{folder}/in")
        assert main(command) == 0
    assert {(r.seq, r.cnt) for r in spark.read.parquet(f"{folder}/out/rows").collect()} == {(i, i + 1) for i in range(6)}


def test_landed_names_are_kept_as_written(spark):
    folder = tempfile.mkdtemp(prefix="cli-names-")
    os.mkdir(f"{folder}/in")
    with open(f"{folder}/in/a b+%2F.csv", "w") as fh:
        fh.write("x\n\ny\n")
    assert main(["copy_landed_lines", "--input", f"{folder}/in", "--output", f"{folder}/out",
                 "--checkpoint", f"{folder}/ck"]) == 0
    got = {tuple(r) for r in spark.read.parquet(f"{folder}/out").select("file_name", "line_no", "value").collect()}
    assert got == {("a b+%2F.csv", 1, "x"), ("a b+%2F.csv", 2, ""), ("a b+%2F.csv", 3, "y")}
