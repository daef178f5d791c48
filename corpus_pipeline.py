"""From raw documents to token ids, in five stages.

Each stage takes what the one before kept, as a table, and returns a table: documents of
low quality go, then copies, near copies and documents that hold benchmark items; what
remains is tokenized.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm import byte_bpe, decontamination, exact_dedup, minhash, quality
from streamkit.session import written


def accepted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, accepts."""
    model = quality.model_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = quality.with_quality(docs, model, score_col="__quality")
    return scored.where(F.col("__quality") >= quality.ACCEPTED).drop("__quality")


def distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def dissimilar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return minhash.drop_near_copies(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document that decode to its text again.

    The ids are stored before they are decoded, so that a task needs memory for one of the two at a time.
    """
    ranks = byte_bpe.ranks_file()
    rows = byte_bpe.decode_tokens(written(byte_bpe.encode_texts(docs, ranks), "tokens"), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return rows.select("doc_id", "lang", "source", F.size("tokens").cast("long").alias("n_tokens"), "tokens",
                       exact.alias("round_trip"))


STAGES = [
    ("quality", accepted),
    ("exact copies", distinct),
    ("near copies", dissimilar),
    ("benchmark leaks", decontaminated),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "stage")
    return docs
