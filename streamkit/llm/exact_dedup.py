"""Exact deduplication with keyed state kept on disk.

Every document arrives as a small record: the digest of its text, its
identifier and a locator (file and row) under which the content can be read
again.  A stream folds the records into state keyed by digest, held in RocksDB
and never expired, so texts that arrive later are matched against everything
seen before.  A hit is only a claim: the full bytes of all texts that share a
digest are compared, and digests that cover different texts are split by text.

Texts that have no copy stay where they are.  A text with very many copies is not moved either: each
task combines its copies to one lowest and one highest text.  Only texts with few copies are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.frequent_keys import join_groups
from streamkit.session import scratch_path, written

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # many small stores would otherwise reserve several MB of disk each
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
LOCATOR = ("file", "row")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def located(docs: DataFrame) -> DataFrame:
    """``docs`` with the file and row of each record; stored first if it has no files."""
    try:
        docs.select("_metadata.row_index")
    except Exception as e:
        if "_metadata" not in str(e):
            raise
        docs = written(docs, "documents")
    return docs.select("*", F.struct(F.col("_metadata.file_path").alias("file"),
                                     F.col("_metadata.row_index").alias("row")).alias("__at"))


def fold_arrivals(spark: SparkSession, arrivals: str, schema, checkpoint: str, output: str,
                  files_per_batch: int = 10_000) -> DataFrame:
    """Fold arrival records not yet seen under ``checkpoint`` into the state; return the state.

    Run again after new files have landed in ``arrivals``, it continues from the
    stored state.  Each batch writes its changed keys into a folder of its own,
    replaced when the batch is replayed.  Both values of a key only grow, so
    the latest is the largest.
    """
    before = {k: spark.conf.get(k, None) for k in STATE_CONF}
    for k, v in STATE_CONF.items():
        spark.conf.set(k, v)
    try:
        state = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(arrivals)
                 .groupBy("digest")
                 .agg(F.max(F.struct("id", *LOCATOR)).alias("keep"), F.count("*").alias("n")))
        (state.writeStream.outputMode("update").trigger(availableNow=True)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, i: df.write.mode("overwrite").parquet(f"{output}/batch={i}"))
         .start().awaitTermination())
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    return (spark.read.parquet(output).groupBy("digest")
            .agg(F.max("keep").alias("keep"), F.max("n").alias("n")))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group documents whose texts are identical byte for byte.

    Returns one row per input row: ``id``, ``keep_id`` (the largest id of the
    group), ``group_size``, ``kept``, ``digest`` and the row's locator ``file``,
    ``row``.  A null text counts as empty.  Repeated rows are copies of each
    other, and exactly one of them is kept: ties on the id go to the last file
    and row.  A null id loses against any other.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    full = located(docs).select(F.col(id_col).alias("id"), text.alias("text"), "__at.*")
    full = full.withColumn("digest", digest(F.col("text")))
    arrivals = scratch_path(spark, "arrivals")
    records = full.select("digest", "id", *LOCATOR)
    records.write.parquet(arrivals)
    state = written(fold_arrivals(spark, arrivals, records.schema, scratch_path(spark, "state"),
                                  scratch_path(spark, "changes")), "groups")

    claims = written(state.where("n > 1").select("digest", "n"), "claims")
    mixed = written(join_groups(full, claims, "digest", "n").groupBy("digest")
                    .agg(F.min("text").alias("low"), F.max("text").alias("high"))
                    .where("low != high").select("digest"), "mixed")
    rows = spark.read.schema(records.schema).parquet(arrivals)
    out = join_groups(rows, state, "digest", "n")
    if not mixed.isEmpty():
        odd = full.join(mixed, "digest")
        by_text = odd.groupBy("digest", "text").agg(
            F.max(F.struct("id", *LOCATOR)).alias("keep"), F.count("*").alias("n"))
        out = out.join(mixed, "digest", "left_anti").unionByName(
            odd.join(by_text, ["digest", "text"]).drop("text"))
    kept = F.struct(*LOCATOR) == F.struct("keep.file", "keep.row")
    return out.select("id", F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"),
                      kept.alias("kept"), "digest", *LOCATOR)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    docs = located(docs)
    lost = exact_groups(docs.drop("__at"), id_col, text_col).where("not kept")
    lost = written(lost.select(F.struct(*LOCATOR).alias("__at")), "copies")
    return docs.join(lost.hint("merge"), "__at", "left_anti").drop("__at")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which copy of its text stays and how many copies there are."""
    groups = exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
