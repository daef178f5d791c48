from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from streamkit.llm import vector_codes


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """The same quantization with every distance computed, on usable ``(id, vector)`` rows."""
    rows = sorted(rows)
    whole = np.floor(1024 * np.array([v for _, v in rows], "f8")).astype("i8")
    codes, error, books = [], np.zeros(len(rows), "i8"), []
    for x in np.split(whole, parts, axis=1):
        book = x[:entries].copy()
        for step in range(rounds + 1):
            nearest = np.array([((book - v) ** 2).sum(axis=1).argmin() for v in x])
            if step < rounds:
                for e in set(nearest.tolist()):
                    book[e] = x[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        error += ((x - book[nearest]) ** 2).sum(axis=1)
        books.append(book)
    return {i: ([int(c[k]) for c in codes], int(error[k])) for k, (i, _) in enumerate(rows)}, np.array(books)


def usable(v):
    return v is not None and all(c is not None and math.isfinite(c) for c in v)


def test_whole_table(spark, folder):
    table = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    want, books = plain_codes([(i, v) for i, v, _ in table if usable(v)])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = {}
    for i, v, label in table:
        if usable(v):
            by_label[label] = by_label.get(label, 0) + want[i][1]
    labels = {i: label for i, _, label in table}
    got = vector_codes.embedding_codes(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        code, error = want[r["vec_id"]]
        assert (r["code"], r["error"]) == (bytes(code).hex(), error)
        assert (r["label_error"], r["codebooks_sha256"]) == (by_label[labels[r["vec_id"]]], digest)


def test_bounds_skip_rescans_and_keep_ties_exact():
    rng = np.random.default_rng(5)
    centres = rng.integers(-400, 400, (12, 4))
    x = (centres[rng.integers(0, 12, 3000)] + rng.integers(-9, 9, (3000, 4))).astype("f8")
    books, state, rescanned = [x[:12].copy()], None, []
    books[0][3] = books[0][1]  # equal entries: the lower index wins
    for _ in range(6):
        state, n = vector_codes.reassign(x, state, np.array(books))
        rescanned.append(n)
        assert (state["code"] == ((x[:, None] - books[-1]) ** 2).sum(axis=2).argmin(axis=1)).all()
        book = books[-1].copy()
        for e in set(state["code"].tolist()):
            book[e] = np.floor(x[state["code"] == e].mean(axis=0))
        books.append(book)
    assert rescanned[0] == 3000 and rescanned[-1] < 1500


def test_odd_rows(spark):
    schema = "vec_id long, embedding array<float>, label string, code int, x int"
    nan, inf = float("nan"), float("inf")
    rows = [(3, [0.5, 0.1], "a", 1, 1), (3, [0.5, 0.1], "a", 1, 1), (None, [0.2, 0.3], None, 1, 1), (1, [-0.5, 0.0], None, 1, 1),
            (4, None, "a", 1, 1), (5, [None, 0.1], "a", 1, 1), (6, [nan, 0.1], "a", 1, 1), (7, [0.1, -inf], "a", 1, 1),
            (8, [0.1, 0.2, 0.3], "a", 1, 1), (9, [], "a", 1, 1)]
    table = spark.createDataFrame(rows, schema)
    coded, books = vector_codes.compress(table, parts=2, entries=8, rounds=2)
    assert books.shape == (2, 4, 1)  # four usable vectors
    assert sorted((r["id"] is None, r["id"] or 0, r["error"]) for r in coded.collect()) == [
        (False, 1, 0), (False, 3, 0), (False, 3, 0), (True, 0, 0)]
    assert vector_codes.compress(table.limit(0))[0].collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(table, parts=3)
