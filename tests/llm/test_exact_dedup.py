from __future__ import annotations

from pyspark.sql import functions as F

from streamkit.llm import exact_dedup
from tests.conftest import same_rows

SCHEMA = "doc_id long, text string, digest string, n int"


def rows(df):
    return sorted(df.collect(), key=str)


def test_query_matches_sql(spark, folder, duck_docs):
    got = exact_dedup.duplicate_documents(spark, folder)
    res = duck_docs.execute(exact_dedup.DUPLICATE_DOCUMENTS_SQL)
    assert got.columns == [d[0] for d in res.description]
    assert same_rows(got.collect(), res.fetchall())


def test_colliding_digests_are_split_by_their_bytes(spark):
    texts = ["a", "b", "a", None, "", "a ", "A", "x" * 300_000, "x" * 300_000, "c"]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    got = exact_dedup.exact_groups(docs, digest=lambda t: F.substring(F.hex(F.length(t)), 1, 1).cast("binary"))
    assert {r["id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got.collect()} == {
        0: (2, 2, False), 2: (2, 2, True), 1: (1, 1, True), 3: (4, 2, False), 4: (4, 2, True),
        5: (5, 1, True), 6: (6, 1, True), 7: (8, 2, False), 8: (8, 2, True), 9: (9, 1, True)}


def test_repeated_rows_and_null_ids_keep_exactly_one(spark):
    docs = spark.createDataFrame([(1, "t", "d", 1)] * 3 + [(None, "t", "d", 2), (None, None, None, None)], SCHEMA)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert rows(kept) == rows(spark.createDataFrame([(1, "t", "d", 1), (None, None, None, None)], SCHEMA))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_groups(docs).collect() == []
    assert exact_dedup.drop_copies(docs).collect() == []


def test_state_continues_when_more_records_land(spark, tmp_path):
    land, ckpt, out = (str(tmp_path / n) for n in ("land", "ckpt", "out"))
    record = "digest string, id long, file string, row long"
    spark.createDataFrame([("a", 1, "f", 0), ("b", 2, "f", 1)], record).write.parquet(land)
    schema = spark.read.parquet(land).schema
    exact_dedup.fold_arrivals(spark, land, schema, ckpt, out)
    spark.createDataFrame([("a", 7, "g", 0), ("c", 3, "g", 1)], record).write.mode("append").parquet(land)
    state = exact_dedup.fold_arrivals(spark, land, schema, ckpt, out)
    assert {r["digest"]: (r["keep"]["id"], r["n"]) for r in state.collect()} == {"a": (7, 2), "b": (2, 1), "c": (3, 1)}
