from __future__ import annotations

import math

import numpy as np

from streamkit.llm import whitening


def test_whole_table(spark, folder, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 100)  # several blocks, the last one short
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
               if r["embedding"] is not None and all(c is not None and math.isfinite(c) for c in r["embedding"])}
    ids = sorted(vectors)
    x = np.floor(64 * np.array([vectors[i] for i in ids], "f8")).astype("i8") + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    apart = n * x - sums
    variances, directions = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    want = (apart / n) @ directions[:, :32] / np.sqrt(variances[:32])

    got = sorted(whitening.whitened_embeddings(spark, folder).collect(), key=lambda r: (r["vec_id"], r["component"]))
    assert [(r["vec_id"], r["component"]) for r in got] == [(i, c) for i in ids for c in range(1, 33)]
    values = np.array([r["whitened"] for r in got]).reshape(n, 32)
    assert np.allclose(values * np.sign((values * want).sum(axis=0)), want, atol=1e-8)
    assert [r["deviation"] for r in got[::32]] == (apart ** 2).sum(axis=1).tolist()
    assert np.allclose([r["explained"] for r in got[:32]], variances[:32] / variances.sum())
    assert {r["n"] for r in got} == {n} and max(r["identity_error"] for r in got) < 1e-9


def test_odd_rows(spark):
    schema = "vec_id long, embedding array<float>, index string, values int"
    rows = [(1, [1.0, 2.0, 5.0], "a", 1), (1, [1.0, 2.0, 5.0], "a", 1), (None, [3.0, 1.0, 5.0], None, None),
            (2, None, "a", 1), (3, [1.0, None, 5.0], "a", 1), (4, [1.0, float("inf"), 5.0], "a", 1), (5, [1.0], "a", 1)]
    table = spark.createDataFrame(rows, schema)
    out, n, explained, error = whitening.whiten(table)
    got = out.collect()
    assert n == 3 and len(got) == 3 and len(explained) == 1 and error < 1e-9  # all points lie on one line
    assert all(len(r["values"]) == 1 for r in got)
    same, n, explained, _ = whitening.whiten(table.where("vec_id = 1"))
    assert n == 2 and [list(r["values"]) for r in same.collect()] == [[], []] and not len(explained)
    assert whitening.whiten(table.limit(0))[0].collect() == []
