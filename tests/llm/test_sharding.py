from __future__ import annotations

import zlib
from collections import defaultdict

from streamkit.llm import sharding


def check(rows, shards, largest):
    by = defaultdict(list)
    for r in rows:
        by[r["shard"]].append(r)
    for part in by.values():
        assert sorted(r["slot"] for r in part) == list(range(len(part)))
    assert set(by) <= set(range(shards))
    mean = sum(r["size"] for r in rows) / shards
    assert all(abs(sum(r["size"] for r in by[s]) - mean) <= largest for s in range(shards))


def test_whole_table(spark, folder):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = sharding.document_shards(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
    check(rows, 24, max(r["size"] for r in rows))


def test_one_text_holds_most_rows_and_ranges_are_subdivided(spark):
    texts = ["same text"] * 2000 + [f"text {i}" * (i % 7) for i in range(900)] + [None, "", "é" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_by_bytes(docs, shards=5, rows_per_task=20).collect()
    assert len(rows) == len(texts)
    check(rows, 5, 10_008)


def test_repeated_rows_null_ids_few_rows_and_none(spark):
    schema = "doc_id long, text string, size int, shard int"
    docs = spark.createDataFrame([(1, "a", 5, 5)] * 3 + [(None, None, None, None)] * 2, schema)
    rows = sharding.shard_by_bytes(docs, shards=4).collect()
    assert len(rows) == 5
    check(rows, 4, 9)
    assert sharding.shard_by_bytes(docs.limit(0)).collect() == []
