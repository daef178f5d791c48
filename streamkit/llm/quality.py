"""Document quality from a conditional random field over lines.

Each line is described by what it looks like: symbols, capitals, digits, repeated
words and phrases, length.  A linear-chain model labels every line good or bad from
its own features, those of the lines around it and the label before it.  The quality
of a document is the average probability of a good line, weighted by line length, so a
short banner above an article counts little and a long block of noise counts much.

Labels exist for whole documents; in training each line carries its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm import chains

TRAINING_DOCS = 2_000
TRAINING_LINES = 200_000
STEPS = 500
RIDGE = 1e-5
ACCEPTED = 0.3
#: What each feature is multiplied by before it is cut off at 1.5: a tenth of the characters
#: being symbols says as much as all words being short.
SCALES = np.array([10, 3, 5, 3, 1, 5, 2, 5, 1, 1], np.float32)
N_FEATURES = len(SCALES)


@cache
def character_kinds() -> np.ndarray:
    """Kind of each character below U+10000: 0 other, 1 lower case or caseless letter, 2 capital, 3 digit, 4 space, 5 mark."""
    def kind(c: str) -> int:
        if c.isalpha():
            return 2 if c.isupper() else 1
        return 3 if c.isdigit() else 4 if c.isspace() else 5 if c in ".,;:'\"-()" else 0
    return np.array([kind(chr(i)) for i in range(0x10000)], dtype=np.uint8)


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line, and its length in characters plus one."""
    lines = text.split("\n")
    sizes = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
    chars = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = character_kinds()[np.minimum(chars, 0xFFFF)]
    starts = np.cumsum(sizes) - sizes
    out = np.zeros((len(lines), N_FEATURES), np.float32)
    counts = [np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in (0, 2, 3, 5)]
    letters = np.maximum(1, np.add.reduceat((kinds == 1) | (kinds == 2), starts, dtype=np.int64))
    out[:, 0] = counts[0] / sizes
    out[:, 1] = np.minimum(1, counts[1] / letters)
    out[:, 2] = counts[2] / sizes
    out[:, 3] = counts[3] / sizes
    out[:, 4] = np.log1p(sizes) / 8
    for i, line in enumerate(lines):
        words = line.split()
        n = len(words)
        if n > 1:
            out[i, 5] = sum(map(str.__eq__, words, words[1:])) / n
            out[i, 6] = 1 - len(set(words)) / n
            if n > 5:
                out[i, 7] = 1 - len(set(zip(words, words[1:], words[2:]))) / (n - 2)
        out[i, 8] = i > 0 and n > 0 and line == lines[i - 1]
        out[i, 9] = n == 0
    return np.minimum(out * SCALES, 1.5), sizes


def in_context(features: np.ndarray, seqs: chains.Layout) -> np.ndarray:
    """Each line's features beside those of the lines before and after it, and a constant."""
    n, k = features.shape
    out = np.zeros((n, 3 * k + 1), np.float32)
    out[:, :k], out[1:, k:2 * k], out[:-1, 2 * k:3 * k], out[:, -1] = features, features[:-1], features[1:], 1
    out[seqs.starts[seqs.lengths > 0], k:2 * k] = 0
    out[(seqs.starts + seqs.lengths - 1)[seqs.lengths > 0], 2 * k:3 * k] = 0
    return out


class LineModel:
    """The chain: weights of a good line's features and the weights of label pairs."""

    def __init__(self):
        self.line, self.pair = np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2))

    def marginals(self, x: np.ndarray, seqs: chains.Layout) -> tuple[np.ndarray, np.ndarray]:
        z = np.clip(x @ self.line, -30, 30)
        weights = np.stack([np.exp(-z / 2), np.exp(z / 2)], 1)
        move = np.exp(self.pair)
        return chains.backward(weights, seqs, move, *chains.forward(weights, seqs, np.ones(2), move))

    def fit(self, x: np.ndarray, good: np.ndarray, seqs: chains.Layout) -> LineModel:
        """Maximise the likelihood of the line labels by gradient steps with momentum and scaling."""
        inside = np.ones(len(x), bool)
        inside[seqs.starts[seqs.lengths > 0]] = False
        label = good.astype(int)
        pairs = np.bincount(2 * label[:-1][inside[1:]] + label[1:][inside[1:]], minlength=4).reshape(2, 2)
        mean, power = np.zeros(len(self.line) + 4), np.zeros(len(self.line) + 4)
        for step in range(1, STEPS + 1):
            marginal, moves = self.marginals(x, seqs)
            slope = np.concatenate([(good - marginal[:, 1]) @ x, (pairs - moves).ravel()]) / max(1, len(x))
            slope -= RIDGE * np.concatenate([self.line, self.pair.ravel()])
            mean, power = 0.9 * mean + 0.1 * slope, 0.99 * power + 0.01 * slope**2
            change = 0.1 * mean / (1 - 0.9**step) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
            self.line += change[:-4]
            self.pair += change[-4:].reshape(2, 2)
        return self

    def scores(self, texts: list[str]) -> np.ndarray:
        """Quality of each text, from 0 to 1."""
        if not texts:
            return np.zeros(0)
        features, sizes = zip(*map(line_features, texts))
        seqs = chains.layout([len(f) for f in features])
        marginal, _ = self.marginals(in_context(np.concatenate(features), seqs), seqs)
        weight = np.concatenate(sizes)
        return np.clip(chains.per_sequence(marginal[:, 1] * weight, seqs) / chains.per_sequence(weight, seqs), 0, 1)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> LineModel:
    """Fit the line model to at most ``TRAINING_DOCS`` labelled documents, chosen by the caller's order.

    Rows without a label are ignored.  Without any labels every score is one half.
    """
    rows = labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).alias("label"))
    features = rows.where("label IS NOT NULL").limit(TRAINING_DOCS).mapInArrow(_features, "label int, lines binary")
    parts, labels, lines = [], [], 0
    for r in features.toLocalIterator():
        part = np.frombuffer(r["lines"], np.float32).reshape(-1, N_FEATURES)
        parts.append(part)
        labels.append(np.full(len(part), r["label"], np.float64))
        lines += len(part)
        if lines > TRAINING_LINES:
            break
    if not parts:
        return LineModel()
    seqs = chains.layout([len(p) for p in parts])
    return LineModel().fit(in_context(np.concatenate(parts), seqs), np.concatenate(labels), seqs)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        lines = [line_features(t.as_py())[0].tobytes() for t in b["text"]]
        yield pa.RecordBatch.from_arrays([b["label"].cast(pa.int32()), pa.array(lines, pa.binary())], ["label", "lines"])


def with_quality(docs: DataFrame, model: LineModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the quality of each whole text in ``score_col``, which replaces a column of that name.

    Empty and null texts are one empty line and get that line's score.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = model.scores([t.as_py() or "" for t in b[text_col]])
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(scores, pa.float64())], [*b.schema.names, score_col])

    docs = docs.drop(score_col)
    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias(score_col)).schema)


def held_out(folds: int, id_col: str = "doc_id"):
    """Whether a document belongs to the part that models never learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def model_from_labels(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Train on a hash sample of labelled documents outside the held-out fifth."""
    chosen = (labels.where(~held_out(5)).where("quality IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS))
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = model_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_quality(docs, model).select(
        "doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
