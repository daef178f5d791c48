"""Short codes for embeddings: product quantization whose rounds skip most distances.

A vector is cut into equal parts and each part is replaced by the index of the
nearest entry of that part's codebook.  The codebooks are refined for a fixed number
of rounds: assign every part to its nearest entry, then move each entry to the mean of
its parts.  All arithmetic is on whole numbers, so the result does not depend on
how the rows are spread over tasks.

Most assignments don't change from round to round, and bounds prove it without looking
at the codebook again.  Each part keeps an upper bound on the distance to its own entry
and a lower bound on the distance to every other one, each stamped with the round in
which it was measured.  All codebooks so far are kept, so a bound is moved on by the
distance between an entry then and now.  That is never more than the sum of its moves
in between, and much less for entries that go to and fro.  Only where the
bounds cross, all entries are compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.frequent_keys import join_groups
from streamkit.llm.vectors import scaled_vectors
from streamkit.session import written

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Relative margin for rounding when two bounds are compared.
MARGIN = 1e-6
STATE = "code array<int>, upper array<float>, upper_at array<int>, lower array<float>, lower_at array<int>"


def squared_distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row of ``x`` to each entry, as whole numbers in doubles."""
    return (x * x).sum(axis=1)[:, None] - 2.0 * (x @ book.T) + (book * book).sum(axis=1)


def reassign(x: np.ndarray, state: dict[str, np.ndarray] | None, books: np.ndarray) -> tuple[dict, int]:
    """Nearest entry and bounds of every row of ``x`` for the last of ``books``, and how many rows were rescanned.

    ``books`` holds the part's codebook of each round, oldest first.  Without a
    state all rows are scanned.  Ties go to the lower index.
    """
    now, book, n = len(books) - 1, books[-1], len(x)
    if state is None:
        state = {"code": np.zeros(n, "i4"), "upper": np.zeros(n, "f4"), "upper_at": np.zeros(n, "i4"),
                 "lower": np.zeros(n, "f4"), "lower_at": np.zeros(n, "i4")}
        open_rows = np.arange(n)
    else:
        state = {k: v.copy() for k, v in state.items()}
        code = state["code"]
        moved = np.sqrt(((books - book) ** 2).sum(axis=2))  # round x entry: net way from then to now
        upper = state["upper"] + moved[state["upper_at"], code]
        # The farthest-moved entry bounds all others, unless it is the row's own: then the second-farthest does.
        order = np.argsort(moved, axis=1)
        top, second = order[:, -1], order[:, -2] if moved.shape[1] > 1 else order[:, -1]
        other = np.where(top[state["lower_at"]] == code, second[state["lower_at"]], top[state["lower_at"]])
        lower = (state["lower"] - moved[state["lower_at"], other]) * (1 - MARGIN)
        open_rows = np.flatnonzero(upper * (1 + MARGIN) >= lower)
        exact = np.sqrt(((x[open_rows] - book[code[open_rows]]) ** 2).sum(axis=1))
        state["upper"][open_rows], state["upper_at"][open_rows] = exact, now
        open_rows = open_rows[exact * (1 + MARGIN) >= lower[open_rows]]
    if len(open_rows):
        d = squared_distances(x[open_rows], book)
        best, at = d.argmin(axis=1), np.arange(len(open_rows))
        state["code"][open_rows], state["upper"][open_rows] = best, np.sqrt(d[at, best])
        d[at, best] = np.inf
        state["lower"][open_rows] = np.minimum(np.sqrt(d.min(axis=1)), np.finfo("f4").max)
        state["upper_at"][open_rows] = state["lower_at"][open_rows] = now
    return state, len(open_rows)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype="i4") * values.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(values).ravel())


def _assign(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """``rows`` with code and bounds for the latest codebooks; ``history`` is round x part x entry x position."""
    parts, width = history.shape[1], history.shape[3]
    known = "code" in rows.columns
    kept = [c for c in rows.columns if c in ("id", "label", "x")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = history.astype("f8")
        for b in batches:
            x = _matrix(b.column("x"), parts * width).astype("f8")
            peak = max(np.abs(x).max(initial=0), np.abs(books[-1]).max(initial=0))
            if 4 * width * peak * peak >= 2.0 ** 53:
                raise ValueError(f"components as large as {peak:.0f} after scaling can't be compared exactly")
            old = {k: _matrix(b.column(k), parts) for k in ("code", "upper", "upper_at", "lower", "lower_at")} if known else None
            new = [reassign(x[:, p * width:(p + 1) * width], old and {k: v[:, p] for k, v in old.items()}, books[:, p])[0]
                   for p in range(parts)]
            columns = {k: _lists(np.stack([s[k] for s in new], axis=1)) for k in new[0]}
            yield pa.RecordBatch.from_arrays([*(b.column(k) for k in kept), *columns.values()], [*kept, *columns])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema)
    return rows.mapInArrow(run, f"{schema}, {STATE}")


def _means(rows: DataFrame, book: np.ndarray) -> np.ndarray:
    """Each entry's mean, rounded down, over the parts assigned to it; unused entries stay."""
    parts, entries, width = book.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), "i8"), np.zeros(parts * entries, "i8")
        for b in batches:
            cell = (_matrix(b.column("code"), parts) + np.arange(parts) * entries).ravel()
            order = np.argsort(cell, kind="stable")
            used, first, n = np.unique(cell[order], return_index=True, return_counts=True)
            sums[used] += np.add.reduceat(_matrix(b.column("x"), width)[order], first, axis=0)
            counts[used] += n
        used = np.flatnonzero(counts)
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), _lists(sums[used])],
                                             ["cell", "n", "sums"])

    partial = rows.select("x", "code").mapInArrow(run, "cell long, n long, sums array<long>")
    # One row per entry: parts * entries rows reach the driver.
    total = partial.groupBy("cell").agg(F.sum("n").alias("n"), F.array(
        *(F.sum(F.get("sums", F.lit(i))) for i in range(width))).alias("sums")).collect()
    new = book.copy().reshape(parts * entries, width)
    for r in total:
        new[r["cell"]] = np.array(r["sums"], "i8") // r["n"]
    return new.reshape(book.shape)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part x entry x position) that decode them.

    Returns ``id``, ``label``, ``code`` (an entry index per part) and ``error`` (squared distance
    to the decoded vector, in units of ``1 / scale``).  The codebooks start from the vectors with the
    lowest ids, ties broken by the vector, null ids last; with fewer vectors than ``entries``
    they are smaller.  See :func:`streamkit.llm.vectors.scaled_vectors` for the vectors that
    are left out; repeated rows each get their code.  The vectors' length must be a multiple of
    ``parts``.  An empty table gives no rows and empty codebooks.
    """
    usable, dims = scaled_vectors(vectors, vector_col, scale)
    if dims % parts:
        raise ValueError(f"{dims} components can't be cut into {parts} equal parts")
    rows = written(usable.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), "x"), "vectors")
    seeds = rows.orderBy(F.asc_nulls_last("id"), "x").limit(entries).collect()
    width = dims // parts
    book = np.array([r["x"] for r in seeds], "i8").reshape(len(seeds), parts, width).transpose(1, 0, 2)
    if not seeds or not width:
        return rows.select("id", "label", F.array_repeat(F.lit(0), parts).alias("code"), F.lit(0).cast("long").alias("error")), book
    history = book[None]
    for _ in range(rounds):
        rows = written(_assign(rows, history), "codes")
        history = np.concatenate([history, _means(rows, history[-1])[None]])
    book = history[-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            code = _matrix(b.column("code"), parts)
            near = book[np.arange(parts), code].reshape(len(code), dims)
            error = ((_matrix(b.column("x"), dims) - near) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("label"), b.column("code"), pa.array(error)],
                                             ["id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = _assign(rows, history).mapInArrow(
        measure, f"id {kinds['id']}, label {kinds['label']}, code array<int>, error long")
    return written(coded, "codes"), book


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-byte code of every embedding, its error, and the error summed over equal labels."""
    coded, book = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    labels = written(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "labels")
    digest = hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.concat_ws("", F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0"))))
    return join_groups(coded, labels, "label", "n").select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
