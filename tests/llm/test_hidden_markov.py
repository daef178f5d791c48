from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np

from streamkit.llm import chains, hidden_markov, word_hashes


def split(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))


def test_word_hashes_follow_words(monkeypatch):
    monkeypatch.setattr(word_hashes, "SLICE", 40)
    texts = ["The cat\x0bsat  the", "", " \n", "É é THE " + "x" * 90 + " cat", "  cat", "y" * 50]
    h, _, n = word_hashes.words([t.encode() for t in texts])
    want = [split(t) for t in texts]
    assert n.tolist() == list(map(len, want))
    flat = [w for t in want for w in t]
    assert len(dict.fromkeys(zip(flat, h.tolist()))) == len(set(flat)) == len(set(h.tolist()))


def test_base_score_and_model_on_held_out_texts(spark, folder):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held[i] for w in [*split(t), None])
    total, distinct = sum(counts.values()), len(counts)
    rows = hidden_markov.document_likelihoods(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = [counts[w] for w in [*split(texts[r["doc_id"]]), None]]
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in found)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held[r["doc_id"]], len(found), sum(c > 0 for c in found), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert r["score"] < 0
    unseen = [r for r in rows if r["held_out"]]
    per_token = [sum(r[c] for r in unseen) / sum(r["n_tokens"] for r in unseen) for c in ("score", "base_score")]
    assert per_token[0] > per_token[1] + 0.1


def test_likelihood_is_the_sum_over_state_paths():
    rng = np.random.default_rng(0)
    model = hidden_markov.normalised(np.array([1, 7], np.uint64), rng.random(8), rng.random((8, 8)),
                                     rng.random((hidden_markov.FREQUENT + hidden_markov.ENDINGS, 8)))
    model.class_tokens = model.class_words = np.zeros(len(model.emit))
    texts = [b"a b a", b""]
    h, ending, n = hidden_markov.tokens(texts)
    word = np.unique(h)
    score = hidden_markov.score_texts(model, texts, word, np.zeros(len(word), np.int64))[3]
    emit = model.emit[model.classes(h, ending)]
    p = model.start * emit[0]
    for e in emit[1:4]:
        p = p @ model.move * e
    assert np.allclose(score, np.log10([p.sum(), (model.start * emit[4]).sum()]))


def test_recursions_by_step_agree_with_those_by_position():
    rng = np.random.default_rng(3)
    seqs = chains.layout([4, 0, 1, 7, 4])
    weights, start, move = rng.random((16, 3)), rng.random(3), rng.random((3, 3))
    assert sorted(seqs.order) == list(range(16)) and seqs.order[:4].tolist() == [5, 0, 12, 4]
    alpha, scale = chains.forward(weights, seqs, start, move)
    by_step = chains.forward_steps(weights.T[:, seqs.order], seqs, start, move)
    assert np.allclose(by_step[0], alpha[seqs.order].T) and np.allclose(by_step[1], scale[seqs.order])
    marginal, moves = chains.backward(weights, seqs, move, alpha, scale)
    by_step = chains.backward_steps(weights.T[:, seqs.order], seqs, move, *by_step)
    assert np.allclose(by_step[0], marginal[seqs.order].T) and np.allclose(by_step[1], moves)
    assert np.allclose(marginal.sum(1), 1) and np.isclose(moves.sum(), 3 + 6 + 3)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, "a " * 50_000, None), (None, "a " * 50_000, None)],
                                 "doc_id long, text string, block int")
    rows = hidden_markov.likelihoods(docs).collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 1, 50_001, 50_001]
    assert all(r["train_tokens"] == 100_004 for r in rows)
    assert len(hidden_markov.likelihoods(docs, "false").collect()) == 4
    assert hidden_markov.likelihoods(docs.limit(0)).collect() == []


def test_training_takes_texts_whole_and_goes_on_until_it_settles(spark):
    # Made-up texts in two "languages" that change now and then.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"{'ab'[k // 40 % 2]}{rng.integers(30)}" for k in range(n)) for n in rng.integers(1, 900, 40)]
    h, ending, n = hidden_markov.tokens([t.encode() for t in texts])
    learning = spark.createDataFrame([(t.encode(),) for t in texts], "text binary")
    guess = hidden_markov.first_guess(np.unique(h), hidden_markov.class_counts(np.unique(h), learning).collect())
    starts, moves, emits, _ = hidden_markov.expected_counts(guess, guess.classes(h, ending), n)
    assert np.allclose([starts.sum(), moves.sum(), emits.sum()], [len(n), (n - 1).sum(), n.sum()])
    model, fit = hidden_markov.baum_welch(hidden_markov.settled(guess, learning), learning)
    assert hidden_markov.baum_welch(model, learning)[1] - fit < 2 * hidden_markov.SMALL_GAIN * abs(fit)


def test_rare_words_keep_their_counts_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "BLOCK_BYTES", 20_000)  # far less than all texts
    texts = [" ".join(["the", *(f"w{k}" for k in range(i % 7, 6000, 3 + i % 4))]) for i in range(12)] + ["", None, "the w1 w9999"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = [[*split(t or ""), None] for t in texts]
    c = Counter(w for i, words in enumerate(found) if i not in (3, 14) for w in words)
    assert len(c) > hidden_markov.FREQUENT
    rows = hidden_markov.likelihoods(docs, "doc_id NOT IN (3, 14)").collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = found[r["id"]]
        base = sum(math.log10((c[w] + 0.1) / (c.total() + 0.1 * (len(c) + 1))) for w in words)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(c[w] > 0 for w in words))
