"""Byte-level BPE encoding and decoding as a tree reduction.

A long text is encoded in halves, recursively, and the token sequences of neighbours
are joined.  A cut can split a word or a merge, so a join re-encodes a window around
it.  The window grows until both edges lie where a solid character is followed by white
space: the split pattern has no match across such a place, so no token beyond it can
depend on what lies inside.  Text without white space may grow the window to both whole
halves, which is slower and still right.  Decoding concatenates up the same tree.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS = "byte_bpe_multi_50k.tiktoken"
#: The pre-token pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 4096
LEAF_TOKENS = 65_536
#: Rows whose token ids a task holds at a time; Spark sends it thousands at once.
ROWS_AT_ONCE = 256


class ByteBpe:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks_file: bytes, leaf_chars: int = LEAF_CHARS):
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks_file.splitlines()) if t}
        self.leaf = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.leaf_chars = leaf_chars
        size = max(ranks.values()) + 1
        self.starts_in_space, self.ends_solid = np.zeros(size, bool), np.zeros(size, bool)
        for token, rank in ranks.items():
            self.starts_in_space[rank] = token[:1].isspace()
            self.ends_solid[rank] = 32 < token[-1] < 127

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf_chars:
            return self.leaf.encode_to_numpy(text, disallowed_special=())
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Tokens of two adjacent texts as one."""
        width = 16
        while True:
            i, j = self.last_break(left, width), self.first_break(right, width)
            if (i or width >= len(left)) and (j < len(right) or width >= len(right)):
                inner = self.leaf.decode_bytes([*left[i:].tolist(), *right[:j].tolist()]).decode()
                window = self.leaf.encode_to_numpy(inner, disallowed_special=())
                return np.concatenate([left[:i], window, right[j:]])
            width *= 4

    def breaks(self, ids: np.ndarray) -> np.ndarray:
        """Indexes of tokens that start with white space after a solid character."""
        return np.flatnonzero(self.ends_solid[ids[:-1]] & self.starts_in_space[ids[1:]]) + 1

    def last_break(self, ids: np.ndarray, width: int) -> int:
        found = self.breaks(ids[-width:])
        return max(0, len(ids) - width) + int(found[-1]) if len(found) else 0

    def first_break(self, ids: np.ndarray, width: int) -> int:
        found = self.breaks(ids[:width])
        return int(found[0]) if len(found) else len(ids)

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            return self.leaf.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``ROWS_AT_ONCE`` together."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def with_tokens(codec: ByteBpe, batches: Iterator[pa.RecordBatch], text_col: str, tokens_col: str) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        ids = [codec.encode(t.as_py() or "") for t in batch[text_col]]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
        yield _with(batch, tokens_col, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))


def with_bytes(codec: ByteBpe, batches: Iterator[pa.RecordBatch], tokens_col: str, bytes_col: str) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        texts = [codec.decode(t.values.to_numpy().tolist() if t.is_valid else []) for t in batch[tokens_col]]
        yield _with(batch, bytes_col, pa.array(texts, pa.binary()))


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", tokens_col: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of each text in ``tokens_col``, which replaces a column of that name.

    Every match of the split pattern is encoded on its own and no special tokens are used.
    A null text has no tokens.  Rows are independent, so repeated rows and nulls in other
    columns pass through.
    """
    ranks = _ranks(docs.sparkSession, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from with_tokens(ByteBpe(ranks.value), batches, text_col, tokens_col)

    kept = docs.drop(tokens_col) if tokens_col != text_col else docs
    schema = kept.select("*", F.array(F.lit(0)).alias(tokens_col)).schema
    return kept.mapInArrow(encode, schema)


def decode_tokens(rows: DataFrame, ranks_path: str, tokens_col: str = "tokens", bytes_col: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that the token ids stand for; null tokens give no bytes."""
    ranks = _ranks(rows.sparkSession, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from with_bytes(ByteBpe(ranks.value), batches, tokens_col, bytes_col)

    kept = rows.drop(bytes_col)
    return kept.mapInArrow(decode, kept.select("*", F.lit(b"").alias(bytes_col)).schema)


def _ranks(spark: SparkSession, path: str):
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _with(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def ranks_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    path = ranks_file(tokenizer_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    digests = encode_texts(docs, path).select(
        "doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"))
    return decode_tokens(digests, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
