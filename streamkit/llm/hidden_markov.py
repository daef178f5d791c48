"""Language-model scores from a hidden Markov model over words.

A hidden state emits a word class, and the class emits the word.  Frequent words are
classes of their own; all others share the class of their last letters.  The states,
which settle on things like the language of a passage, are learned with Baum-Welch:
tasks compute expected counts over their documents, Spark adds them up, and the sums
become the next model, until the texts get hardly more likely.  How often a word occurs within its class comes from the counts
of the whole training corpus.

Those counts grow with the corpus, so no task ever holds all of them.  Documents are
scored in blocks, and each block is brought together with the counts of just the words
that it holds.  The frequent words, which are in every block, are part of the model instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.llm import chains
from streamkit.llm.exact_dedup import located
from streamkit.llm.quality import held_out
from streamkit.llm.word_hashes import words
from streamkit.session import written

STATES = 8
FREQUENT = 4096
ENDINGS = 4096
#: Training ends when a pass adds less than this share of the log-likelihood.
SMALL_GAIN = 1e-3
STARTING_DOCS = 1000
BLOCK_BYTES = 16 << 20
TOKENS_AT_ONCE = 200_000
SLICE_BYTES = 6 << 20
#: Each state starts from this many tokens spread like the whole corpus.
PRIOR_TOKENS = 100
#: Added to every word count, and to the count of one word never seen.
UNSEEN = 0.1
END = np.uint64(1)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end mark after each text, the class of each word's ending, and lengths."""
    h, tail, n = words(texts)
    ends = np.cumsum(n)
    return np.insert(h, ends, END), np.insert(tail * 0x9E3779B1 % (1 << 32) % ENDINGS, ends, 0), n + 1


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text, so a task's arrays stay small."""
    for b in batches:
        ends = np.cumsum(pc.binary_length(b["text"]).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(b):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield b.slice(first, last - first)
            first = last


@dataclass
class Model:
    frequent: np.ndarray
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    frequent_counts: np.ndarray | None = None
    class_tokens: np.ndarray | None = None
    class_words: np.ndarray | None = None
    train_tokens: int = 0
    train_words: int = 0

    def classes(self, h: np.ndarray, ending: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.frequent, h), len(self.frequent) - 1)
        return np.where(self.frequent[at] == h, at, FREQUENT + ending)


def expected_counts(model: Model, classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected starts, moves and emissions, and the log-likelihood of the texts."""
    starts, moves, emits, fit = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((FREQUENT + ENDINGS, STATES)), 0.0
    begins = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths[order])
    first = 0
    while first < len(order):  # texts of similar length together
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - lengths[order[first]] + TOKENS_AT_ONCE)))
        seqs = chains.layout(lengths[order[first:last]])
        part = classes[np.arange(seqs.lengths.sum()) + np.repeat(begins[order[first:last]] - seqs.starts, seqs.lengths)]
        part = part[seqs.order]
        weights = model.emit.T[:, part]
        alpha, scale = chains.forward_steps(weights, seqs, model.start, model.move)
        marginal, m = chains.backward_steps(weights, seqs, model.move, alpha, scale)
        fit += float(np.log(scale).sum())
        starts += marginal[:, :last - first].sum(1)
        moves += m
        for s in range(STATES):
            emits[:, s] += np.bincount(part, marginal[s], minlength=len(emits))
        first = last
    return starts, moves, emits, fit


def normalised(frequent: np.ndarray, starts: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
    """The model that expected counts lead to; every class keeps a small share in each state."""
    overall = emits.sum(1, keepdims=True) + 0.1
    emits = emits + PRIOR_TOKENS * overall / overall.sum()
    return Model(frequent, (starts + 1) / (starts + 1).sum(), (moves + 1) / (moves + 1).sum(1, keepdims=True),
                 emits / emits.sum(0))


def class_counts(frequent: np.ndarray, texts: DataFrame) -> DataFrame:
    """How often each word class occurs in each text: a row of bounded size, however long the text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(frequent, *(np.ones(1),) * 3)
        for b in sliced(batches):
            found = []
            for text in b["text"]:
                h, ending, _ = tokens([text.as_py()])
                found.append(np.unique(model.classes(h, ending), return_counts=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], pa.list_(pa.int64())) for i in (0, 1)], ["classes", "counts"])

    return texts.select("text").mapInArrow(count, "classes array<long>, counts array<long>")


def first_guess(frequent: np.ndarray, rows: list[tuple[list[int], list[int]]]) -> Model:
    """States from clusters of a few documents, given by their ``class_counts``, with similar word classes."""
    counts = np.zeros((max(1, len(rows)), FREQUENT + ENDINGS), np.float32)
    for row, (classes, n) in zip(counts, sorted(map(tuple, rows))):
        row[classes] = n
    if not rows:
        counts += 1
    unit = np.sqrt(counts)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    centres = unit[:1]
    for _ in range(STATES - 1):  # each next centre is the document least like those so far
        centres = np.vstack([centres, unit[np.argmin((unit @ centres.T).max(1))]])
    for _ in range(12):
        near = np.argmax(unit @ centres.T, 1)
        centres = np.array([unit[near == s].sum(0) + 1e-3 * unit.mean(0) for s in range(STATES)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    emits = np.stack([counts[near == s].sum(0) + 0.01 * counts.mean(0) for s in range(STATES)], 1)
    return normalised(frequent, np.bincount(near, minlength=STATES), np.eye(STATES) * 200, emits.astype(float))


def block_words(blocks: DataFrame) -> DataFrame:
    """The distinct words of each block and how often its training texts hold them, ``seen``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in sliced(batches):
            h, ending, n = tokens([t.as_py() for t in b["text"]])
            learn = np.repeat(b["learn"].to_numpy(zero_copy_only=False), n)
            block = np.repeat(b["block"].to_numpy(), n)
            for k in np.unique(block):
                here = block == k
                word, at, index = np.unique(h[here], return_index=True, return_inverse=True)
                seen = np.bincount(index, learn[here], minlength=len(word)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(word), k)), pa.array(word.view(np.int64)),
                     pa.array(ending[here][at].astype(np.int32)), pa.array(seen)], ["block", "word", "ending", "seen"])

    return blocks.select("block", "learn", "text").mapInArrow(count, "block long, word long, ending int, seen long")


def baum_welch(model: Model, learning: DataFrame) -> tuple[Model, float]:
    """One pass over all training texts: a model that explains them better, and the given one's log-likelihood."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in sliced(batches):
            h, ending, n = tokens([t.as_py() for t in b["text"]])
            found = expected_counts(model, model.classes(h, ending), n)
            total = found if total is None else [x + y for x, y in zip(total, found)]
        if total is not None:
            table = np.vstack([total[0][None], total[1], total[2], np.eye(1, STATES) * total[3]])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table))), *map(pa.array, table.T.copy())],
                                             ["row", *names])

    names = [f"s{i}" for i in range(STATES)]
    counts = learning.select("text").mapInArrow(gather, "row long, " + ", ".join(f"{n} double" for n in names))
    rows = counts.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).collect()  # one row per class
    table = np.zeros((1 + STATES + FREQUENT + ENDINGS + 1, STATES))
    for r in rows:
        table[r["row"]] = r[1:]
    return normalised(model.frequent, table[0], table[1:1 + STATES], table[1 + STATES:-1]), table[-1, 0]


def settled(model: Model, learning: DataFrame) -> Model:
    """The model after as many passes as make the training texts notably more likely."""
    before = -np.inf
    while True:
        model, fit = baum_welch(model, learning)
        if not fit - before > SMALL_GAIN * abs(fit):
            return model
        before = fit


def score_texts(model: Model, texts: list[bytes], word: np.ndarray, count: np.ndarray) -> list[np.ndarray]:
    """Tokens, known tokens, word-count score and model score of each text, given the counts of its words."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    out = [np.zeros(len(texts), t) for t in (np.int64, np.int64, float, float)]
    n_all, v_all = model.train_tokens, model.train_words
    first = 0
    while first < len(order):  # texts of similar length together
        last, size = first, 0
        while last < len(order) and (last == first or size + len(texts[order[last]]) < 6 * TOKENS_AT_ONCE):
            size += len(texts[order[last]])
            last += 1
        rows = order[first:last]
        h, ending, n = tokens([texts[i] for i in rows])
        c = count[np.searchsorted(word, h)]
        classes = model.classes(h, ending)
        seqs = chains.layout(n)
        scale = np.empty(len(classes))
        scale[seqs.order] = chains.forward_steps(model.emit.T[:, classes[seqs.order]], seqs, model.start, model.move)[1]
        shared = classes >= FREQUENT
        within = np.where(shared, (c + UNSEEN) / (model.class_tokens[classes] + UNSEEN * (model.class_words[classes] + 1)), 1)
        base = np.log10((c + UNSEEN) / (n_all + UNSEEN * (v_all + 1)))
        for column, values in zip(out, (np.ones(len(h)), c > 0, base, np.log10(scale) + np.log10(within))):
            column[rows] = np.rint(np.add.reduceat(values, seqs.starts, dtype=float)) if column.dtype == np.int64 \
                else np.add.reduceat(values, seqs.starts)
        first = last
    return out


def likelihoods(docs: DataFrame, learn: str = "true", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where the expression ``learn`` holds and score every text.

    Returns one row per input row: ``id``, ``learn``, ``n_tokens`` (words and one end mark),
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (log10
    probability by word counts alone) and ``score`` (by the hidden Markov model).  A null
    text counts as empty and consists of the end mark.  Repeated rows are scored, and
    learned from, once each.  With no row to learn from all words are unseen.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = located(docs.withColumn("__learn", F.expr(f"coalesce({learn}, false)")))
    mean = rows.agg(F.avg(F.octet_length(text))).first()[0] or 1
    per_block = max(1, int(BLOCK_BYTES / max(mean, 1)))
    blocks = rows.select(F.xxhash64("__at.file", F.floor(F.col("__at.row") / per_block)).alias("block"),
                         F.col(id_col).alias("id"), F.col("__learn").alias("learn"), text.alias("text"))
    in_blocks = written(block_words(blocks), "block-words")
    counts = written(in_blocks.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("seen").alias("c")), "words")
    seen = counts.where("c > 0")
    top = seen.orderBy(F.desc("c"), "word").limit(FREQUENT).select("word", "c").collect() or [(0, 0)]
    frequent = np.array([r[0] for r in top], np.int64).view(np.uint64)
    by_word = np.argsort(frequent)
    frequent, frequent_counts = frequent[by_word], np.array([r[1] for r in top], np.int64)[by_word]
    learning = blocks.where("learn")
    share = STARTING_DOCS / max(1, learning.count())
    few = learning.where(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    model = first_guess(frequent, class_counts(frequent, few.limit(2 * STARTING_DOCS)).collect())
    model = settled(model, learning)
    model.frequent_counts = frequent_counts

    model.class_tokens, model.class_words = np.zeros((2, FREQUENT + ENDINGS))
    listed = F.col("word").isin([int(w) for w in frequent.view(np.int64)])
    for r in seen.groupBy("ending", listed.alias("listed")).agg(F.sum("c").alias("n"), F.count("*").alias("v")).collect():
        model.train_tokens += r["n"]
        model.train_words += r["v"]
        if not r["listed"]:
            model.class_tokens[FREQUENT + r["ending"]], model.class_words[FREQUENT + r["ending"]] = r["n"], r["v"]

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        word = np.concatenate([shared.value.frequent, known["word"].to_numpy().view(np.uint64)])
        count = np.concatenate([shared.value.frequent_counts, known["c"].to_numpy()])
        order = np.argsort(word)
        found = score_texts(shared.value, [t.as_py() for t in block["text"]], word[order], count[order])
        n = pa.array(np.full(len(block), shared.value.train_tokens))
        return pa.table([block["id"], block["learn"], *map(pa.array, found[:2]), n, *map(pa.array, found[2:])],
                        names=["id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = blocks.schema["id"].dataType.simpleString()
    known = in_blocks.where(~listed).select("block", "word").join(counts.select("word", "c"), "word")
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, f"id {id_type}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model trained on nine tenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out(10))
    return likelihoods(docs, "NOT held_out").select(
        F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
