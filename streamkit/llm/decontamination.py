"""Finding benchmark items in documents, verbatim or lightly edited.

Texts are word sequences, compared by edit distance.  A random walk copies a window of words, and
after each copy stays at the word or goes on to the next, as a random bit of the word and the step
says.  Two walks that an edit has set apart soon meet again, so windows few edits apart give copies
that agree in most places.  Copies are compared at a few random places at a time, for many walks and
choices of places.  Wherever one choice agrees, the edit distance of the item to the text around is
computed exactly.  ``tests/llm`` measures that this finds over 99 % of items of any length with as
many edits as they may have.

Benchmark items are the query set.  They are taken in blocks of bounded size and sent to
the documents, which are read where they are and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from streamkit.llm.word_hashes import FOLD_MARKS, mix, words

EDITS_PER_WORD = 0.2
#: Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 1 << 21
WORDS_AT_ONCE = 1 << 18
CELLS_AT_ONCE = 1 << 20
WALKS, CHOICES = 8, 4
#: For windows of at least so many words: steps of a walk, places compared at a time, and words between windows of a text.
WINDOWS = {1: (1, 1, 1), 3: (6, 2, 1), 8: (12, 3, 2)}
#: Longer items are cut into windows of this many words or up to twice as many; one of them has its share of edits or fewer.
WINDOW = 10
#: Places in an item's window from which walks start.
OFFSETS = 4
_TIMES = np.uint64(0x9E3779B97F4A7C15)


def allowed(n: int) -> int:
    """Edits that an item of ``n`` words may have."""
    return int(EDITS_PER_WORD * n)


def window_kind(n: int) -> int:
    """The key in ``WINDOWS`` for a window of ``n`` words."""
    return max(k for k in WINDOWS if k <= n)


def walk_keys(h: np.ndarray, starts: np.ndarray, kind: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each walk and choice of places: the starts that have a key, the keys, and the last words they depend on.

    Starts where the chosen places hold the same word of the text twice have no key.
    """
    steps, places, _ = WINDOWS[kind]
    rng = np.random.default_rng(kind)
    h = np.concatenate([h, np.zeros(steps, np.uint64)])
    for walk in range(WALKS if steps > 1 else 1):
        bits = mix(h ^ rng.integers(1 << 63, dtype=np.uint64))
        at = np.empty((steps, len(starts)), np.int64)
        at[0] = starts
        for j in range(1, steps):
            at[j] = at[j - 1] + ((bits[at[j - 1]] >> np.uint64(j)) & np.uint64(1)).astype(np.int64)
        for choice in range(CHOICES if steps > 1 else 1):
            chosen = [0, *sorted((1 + rng.permutation(steps - 1)[:places - 1]).tolist())]
            apart = np.flatnonzero(np.all([at[a] != at[b] for a, b in pairwise(chosen)] or [np.ones(len(starts), bool)], axis=0))
            keys = np.full(len(apart), (kind * WALKS + walk) * CHOICES + choice, np.uint64)
            for j in chosen:
                keys = keys * _TIMES + h[at[j, apart]]
            yield apart, mix(keys), at[chosen[-1], apart]


def least_edits(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each row, the least edit distance between the item and any stretch of the text."""
    n = np.arange(texts.shape[1] + 1, dtype=np.int32)
    cost = np.zeros((len(texts), len(n)), np.int32)
    for i in range(items.shape[1]):
        new = cost + 1
        np.minimum(new[:, 1:], cost[:, :-1] + (texts != items[:, i:i + 1]), out=new[:, 1:])
        cost = np.minimum.accumulate(new - n, axis=1) + n
    return cost.min(1)


def nearest_stretch(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Least edit distance between ``item`` and any stretch of ``text``, and that stretch's start and end."""
    n = np.arange(len(text) + 1)
    cost, start = np.zeros(len(text) + 1, np.int64), n.copy()
    for i, word in enumerate(item, 1):
        swap, drop = cost[:-1] + (text != word), cost[1:] + 1
        new = np.concatenate([[i], np.minimum(swap, drop)])
        begin = np.concatenate([[0], np.where(swap <= drop, start[:-1], start[1:])])
        ahead = np.minimum.accumulate(new - n)  # words of the text that the item lacks
        source = np.maximum.accumulate(np.where(new - n == ahead, n, 0))
        cost, start = ahead + n, begin[source]
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), end


class Items:
    """Benchmark items with the keys of walks through their windows."""

    def __init__(self, ids: list, texts: list[bytes]):
        self.h, _, self.n = words(texts, FOLD_MARKS)
        self.bounds = np.cumsum(self.n) - self.n
        self.ids = ids
        windows: dict[int, list[tuple[int, int, int]]] = {}
        for item, n in enumerate(self.n.tolist()):
            parts = max(1, n // WINDOW)
            for first, end in pairwise(n * i // parts for i in range(parts + 1)):
                if end > first:
                    windows.setdefault(window_kind(end - first), []).extend(
                        (item, at, end) for at in range(first, min(end, first + OFFSETS)))
        self.kinds = sorted(windows)
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for kind, places in windows.items():
            item, offset, end = np.array(places).T
            for which, keys, last in walk_keys(self.h, self.bounds[item] + offset, kind):
                inside = last < (self.bounds[item] + end)[which]
                found.append((keys[inside], item[which[inside]], offset[which[inside]]))
        keys, item, offset = map(np.concatenate, zip(*found))
        order = np.argsort(keys, kind="stable")
        self.keys, self.item, self.offset = keys[order], item[order], offset[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.keys >> np.uint64(42)] = True

    def _tries(self, h: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Text, item and about where among all words the item would start, in fours, for each walk that agrees with one of an item."""
        tries = [np.zeros((0, 3), np.int64)]
        for kind in self.kinds:
            for first in range(0, len(h), WORDS_AT_ONCE):
                end = min(len(h), first + WORDS_AT_ONCE)
                starts = np.arange(0, end - first, WINDOWS[kind][2])
                for which, keys, last in walk_keys(h[first:end + WINDOWS[kind][0]], starts, kind):
                    some = np.flatnonzero(self.maybe[keys >> np.uint64(42)])
                    at, last, keys = first + starts[which[some]], first + last[some], keys[some]
                    inside = (last < len(h)) & (owner[at] == owner[np.minimum(last, len(h) - 1)])
                    at, keys = at[inside], keys[inside]
                    low = np.searchsorted(self.keys, keys)
                    count = np.searchsorted(self.keys, keys, "right") - low
                    at, k = np.repeat(at, count), np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
                    tries.append(np.unique(np.stack([owner[at], self.item[k], (at - self.offset[k]) // 4], 1), axis=0))
        return np.unique(np.concatenate(tries), axis=0)

    def find(self, texts: list[bytes]) -> list[tuple[int, int, int, int, int]]:
        """Text, item, edits, first word and number of words of each item's best match in each text."""
        h, _, n = words(texts, FOLD_MARKS)
        bounds = np.cumsum(n) - n
        tries = self._tries(h, np.repeat(np.arange(len(n)), n))
        size = self.n[tries[:, 1]]
        best = {}
        for length in np.unique(size).tolist():
            slack = allowed(length) + 4
            same = tries[size == length]
            rows = max(1, CELLS_AT_ONCE // (length + 2 * slack))
            for some in (same[i:i + rows] for i in range(0, len(same), rows)):
                text, item, start = some[:, 0], some[:, 1], 4 * some[:, 2]
                at = start[:, None] + np.arange(-slack, length + slack)
                inside = (at >= bounds[text][:, None]) & (at < (bounds + n)[text][:, None])
                near = np.where(inside, h[np.clip(at, 0, len(h) - 1)], 0)
                wanted = self.h[self.bounds[item][:, None] + np.arange(length)]
                for k in np.flatnonzero(least_edits(wanted, near) <= allowed(length)).tolist():
                    edits, first, end = nearest_stretch(wanted[k], near[k][inside[k]])
                    match = (edits, int(at[k][inside[k]][0] - bounds[text[k]]) + first, end - first)
                    pair = int(text[k]), int(item[k])
                    best[pair] = min(match, best.get(pair, match))
        return [(*pair, *match) for pair, match in sorted(best.items())]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts of the items, in blocks of ``BLOCK_BYTES`` or one longer item."""
    ids, texts, size = [], [], 0
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    for item, text in benchmark.select(F.col(item_col), text).toLocalIterator():
        if ids and size + len(text) > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(bytes(text))
        size += len(text) + 64
    if ids:
        yield ids, texts


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items that occur in documents with at most one edit per five words.

    Returns one row per document and item: ``id``, ``item``, ``edits``, ``first_word`` and
    ``n_words`` of the best match, counting runs of letters and digits as words.  Items of
    fewer than five words match only without edits.  Null and empty texts match nothing.
    Repeated rows are reported once each.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    id_type, item_type = rows.schema["id"].dataType, benchmark.schema[item_col].dataType
    schema = f"id {id_type.simpleString()}, item {item_type.simpleString()}, edits int, first_word long, n_words long"
    arrow_type = to_arrow_type(item_type)

    def search(block):
        known = spark.sparkContext.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(*known.value)
            for b in batches:
                for part in _slices(b, "text"):
                    found = items.find([t.as_py() for t in part["text"]])
                    text, item, edits, first, count = zip(*found) if found else [()] * 5
                    yield pa.RecordBatch.from_arrays(
                        [part["id"].take(pa.array(text, pa.int64())), pa.array([items.ids[i] for i in item], arrow_type),
                         pa.array(edits, pa.int32()), pa.array(first, pa.int64()), pa.array(count, pa.int64())],
                        ["id", "item", "edits", "first_word", "n_words"])
        return rows.mapInArrow(find, schema)

    found = spark.createDataFrame([], schema)
    for block in _blocks(benchmark, item_col, item_text_col):
        found = found.union(search(block))
    return found


def _slices(batch: pa.RecordBatch, text_col: str) -> Iterator[pa.RecordBatch]:
    """Stretches of the batch with a bounded amount of text, or one long text."""
    first = size = 0
    for i, text in enumerate(batch[text_col]):
        size += len(text.as_buffer() or b"") // 6
        if size > WORDS_AT_ONCE:
            yield batch.slice(first, i + 1 - first)
            first, size = i + 1, 0
    if first < len(batch):
        yield batch.slice(first)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, all columns unchanged.

    Each row is judged by its own text, so null and repeated ids do no harm.
    """
    def search(kept: DataFrame, block) -> DataFrame:
        known = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(*known.value)
            for b in batches:
                for part in _slices(b, text_col):
                    leaking = {t for t, *_ in items.find([(t.as_py() or "").encode() for t in part[text_col]])}
                    yield part.filter(pa.array([i not in leaking for i in range(len(part))], pa.bool_()))
        return kept.mapInArrow(clean, docs.schema)

    for block in _blocks(benchmark, "item_id", "text"):
        docs = search(docs, block)
    return docs


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its position and number of edits."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return leaks(docs, benchmark).select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "edits", "first_word", "n_words")
