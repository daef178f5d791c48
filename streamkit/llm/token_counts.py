"""Token counts without tokenizing most of the text.

Text is cut into pre-tokens exactly as the tokenizer does.  For a word-level BPE
vocabulary most pre-tokens are themselves vocabulary entries, but being an entry
does not make a string one token: merges may lead elsewhere.  So every vocabulary
string is encoded once, before the job starts and not in its tasks, and those proven to come out as one
token form a set.  Pre-tokens in the set count as one; only the others are merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
REMEMBERED = 500_000


def split_pattern(spec: dict) -> str:
    """The expression whose matches are the pre-tokens."""
    steps = spec["pre_tokenizer"]["pretokenizers"]
    return next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")


def proven_whole(definition: str) -> list[str]:
    """Vocabulary strings that form one pre-token and encode as one token."""
    spec, tokenizer = json.loads(definition), Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    suffix = spec["model"]["end_of_word_suffix"]
    pieces = regex.compile(split_pattern(spec))
    names = [t[: -len(suffix)] for t in spec["model"]["vocab"] if t.endswith(suffix) and t != suffix]
    texts = [t for t in pd.unique(pd.Series(map(from_byte_letters, names)).dropna())
             if pieces.findall(t) == [t] and tokenizer.normalizer.normalize_str(t) == t]
    return [t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)) if len(e.ids) == 1]


def from_byte_letters(name: str) -> str | None:
    """The text behind a byte-level vocabulary name; None where it is no whole text."""
    try:
        return bytes(BYTE_OF[c] for c in name).decode()
    except (KeyError, UnicodeDecodeError):
        return None


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


BYTE_OF = byte_letters()


class Counter:
    """Counts the tokens of texts; remembers the counts of recently merged pre-tokens."""

    def __init__(self, definition: str, whole: Iterable[str]):
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.pieces = regex.compile(split_pattern(spec))
        self.known = dict.fromkeys(whole, 1)
        self.whole = len(self.known)

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):  # the library cuts these out before all else
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self.known) > self.whole + REMEMBERED:
            self.known = dict(list(self.known.items())[: self.whole])
        pieces = self.pieces.findall(self.tokenizer.normalizer.normalize_str(text))
        known = self.known
        try:
            return sum(map(known.__getitem__, pieces))
        except KeyError:
            new = list({p for p in pieces if p not in known})
            merged = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            known.update(zip(new, (len(e.ids) for e in merged)))
            return sum(map(known.__getitem__, pieces))


def count_tokens(docs: DataFrame, definition_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` and ``n_tokens`` of every text, counted as the tokenizer library does.

    No begin, end or padding tokens are added and nothing is truncated.  A null text
    counts as empty and has no tokens.  Rows are independent: repeated rows and null ids
    come back as they are.
    """
    with open(definition_path, encoding="utf-8") as f:
        text = f.read()
    # At most the vocabulary itself.
    known = docs.sparkSession.sparkContext.broadcast((text, proven_whole(text)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = Counter(*known.value)
        for batch in batches:
            n = [counter.count(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_bytes"], pa.array(n, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
