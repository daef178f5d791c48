"""Token ids and counts against the libraries themselves."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamkit.llm import byte_bpe, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
ODD = ["", " ", "\n\n  x", "it's we'll 'tis", "a" * 30_000, " " * 9_000 + "b", "漢字" * 4_000, "é " * 5_000,
       "x  y z", "don'", "\r\n\t" * 999, "<|endoftext|> a <|startoftext|>", "\U0001f600‍" * 700]


@pytest.fixture(scope="module")
def small_leaves():
    with open(byte_bpe.ranks_file(), "rb") as f:
        return byte_bpe.ByteBpe(f.read(), leaf_chars=3)


@pytest.fixture(scope="module")
def counter():
    with open(os.path.join(FOLDER, token_counts.VOCABULARY), encoding="utf-8") as f:
        definition = f.read()
    return token_counts.Counter(definition, token_counts.proven_whole(definition))


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab's ltre\n\t1é漢! 　İ́"), max_size=60) | st.text(max_size=60))
def test_any_cut_gives_the_library_result(small_leaves, counter, text):
    ids = small_leaves.encode(text).tolist()
    assert ids == small_leaves.leaf.encode_ordinary(text)
    assert small_leaves.decode(ids) == text.encode()
    assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_long_texts_without_breaks(small_leaves, counter):
    for text in ODD:
        small_leaves.leaf_chars = max(3, len(text) // 9)
        assert small_leaves.encode(text).tolist() == small_leaves.leaf.encode_ordinary(text)
        assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    small_leaves.leaf_chars = 3


def test_vocabulary_strings_are_proven_not_assumed(counter):
    whole = [t for t, n in counter.known.items() if n == 1]
    for t in random.Random(0).sample(whole, 300):
        assert len(counter.tokenizer.encode(t, add_special_tokens=False).ids) == 1


def test_document_queries(spark, folder):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    with open(byte_bpe.ranks_file(), "rb") as f:
        leaf: tiktoken.Encoding = byte_bpe.ByteBpe(f.read()).leaf
    sha = lambda b: hashlib.sha256(b).hexdigest()
    rows = byte_bpe.document_tokens(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = leaf.encode_ordinary(texts[r["doc_id"]])
        assert tuple(r)[1:] == (len(ids), sha(",".join(map(str, ids)).encode()), sha(texts[r["doc_id"]].encode()))
    library = Tokenizer.from_file(os.path.join(FOLDER, token_counts.VOCABULARY))
    counts = token_counts.document_token_counts(spark, folder).collect()
    assert len(counts) == len(texts)
    for r in counts:
        n = len(library.encode(texts[r["doc_id"]], add_special_tokens=False).ids)
        assert tuple(r)[1:] == (len(texts[r["doc_id"]].encode()), n, n > 2048)


def test_nulls_repeats_clashing_columns_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 7), (1, "a b", 7), (None, None, None)], "doc_id long, text string, tokens int")
    path = byte_bpe.ranks_file()
    got = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, path), path)
    assert sorted((bytes(r["decoded"]), len(r["tokens"])) for r in got.collect()) == [(b"", 0), (b"a b", 2), (b"a b", 2)]
    assert byte_bpe.encode_texts(docs.limit(0), path).collect() == []
    vocabulary = os.path.join(FOLDER, token_counts.VOCABULARY)
    counts = token_counts.count_tokens(docs, vocabulary).collect()
    assert sorted(r["n_tokens"] for r in counts) == [0, 2, 2]
    assert token_counts.count_tokens(docs.limit(0), vocabulary).collect() == []


def test_large_batches_are_encoded_and_decoded_in_pieces(small_leaves):
    texts = [f"line {i} é" * (i % 3) for i in range(2 * byte_bpe.ROWS_AT_ONCE + 7)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    encoded = list(byte_bpe.with_tokens(small_leaves, iter([batch]), "text", "tokens"))
    whole = pa.Table.from_batches(encoded).combine_chunks().to_batches()
    decoded = list(byte_bpe.with_bytes(small_leaves, iter(whole), "tokens", "decoded"))
    for pieces in (encoded, decoded):
        assert [len(b) for b in pieces] == [byte_bpe.ROWS_AT_ONCE, byte_bpe.ROWS_AT_ONCE, 7]
    assert [t.decode() for b in decoded for t in b["decoded"].to_pylist()] == texts
