from __future__ import annotations

import itertools

import numpy as np

from streamkit.llm import chains, quality


def test_recursions_match_enumeration():
    rng = np.random.default_rng(3)
    lengths = [3, 0, 1, 4]
    weights, start, move = rng.random((8, 2)) + 0.1, rng.random(2), rng.random((2, 2))
    seqs = chains.layout(lengths)
    alpha, scale = chains.forward(weights, seqs, start, move)
    marginal, moves = chains.backward(weights, seqs, move, alpha, scale)
    totals, want_moves = chains.per_sequence(np.log(scale), seqs), np.zeros((2, 2))
    for first, n, total in zip(seqs.starts, lengths, totals):
        paths = {}
        for path in itertools.product(range(2), repeat=n):
            p = 1.0
            for t, s in enumerate(path):
                p *= weights[first + t, s] * (start[s] if t == 0 else move[path[t - 1], s])
            paths[path] = p
        z = sum(paths.values())
        assert np.isclose(np.exp(total), z)
        for path, p in paths.items():
            for a, b in zip(path, path[1:]):
                want_moves[a, b] += p / z
        for t in range(n):
            assert np.isclose(marginal[first + t, 1], sum(p for path, p in paths.items() if path[t]) / z)
    assert np.allclose(moves, want_moves)


def test_held_out_accuracy(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality.document_quality(spark, folder)
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    unseen = rows.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in unseen]) >= 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (1, "", 0.5), (None, "a\n\nb " + "c" * 200_000, None)],
                                 "doc_id long, text string, score double")
    model = quality.LineModel()
    got = quality.with_quality(docs, model).collect()
    assert len(got) == 3 and all(abs(r["score"] - 0.5) < 1e-9 for r in got)
    assert quality.with_quality(docs.limit(0), model).collect() == []
    none = quality.model_from_labels(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert not none.line.any()
