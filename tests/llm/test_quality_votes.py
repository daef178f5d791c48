from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from streamkit.llm import quality_votes


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_whole_table(spark, folder):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = quality_votes.document_verdicts(spark, folder)
    got = rows.collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r[1:7]) == plain_counts(texts[r["doc_id"]])
        assert not (r["kept"] and r["base_failed"])
    labelled = rows.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed")
    share = {r["quality"]: r["kept"] for r in labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.98 and share[0] < 0.1


def test_estimation_finds_the_unreliable_rule():
    # Made-up votes: the first two rules always agree, the third is bad on every other document.
    good, bad = quality_votes.GOOD, quality_votes.BAD
    patterns = [([good, good, good], 450), ([good, good, bad], 450), ([bad, bad, good], 50), ([bad, bad, bad], 50)]
    share, accuracy = quality_votes.estimate(patterns, 3)
    assert abs(share - 0.9) < 0.02
    assert accuracy[0][0] > 0.95 and accuracy[0][1] < 0.05 and abs(accuracy[2][0] - accuracy[2][1]) < 0.05


def test_odd_texts(spark):
    # Made-up texts: none, spaces only, other white space, overlapping and touching repeats, and a very long one.
    texts = [None, "", " \t\n\x0b\f\r", "a b c", "a a a a a a a", "a b c d e a b c d e", "x a b c d e y a b c d e z\nz\nz\n\nz",
             "a b c d", "word " * 60_000 + "end", "中文。 " * 12, "one\r\ntwo\r\none\r\n", "a b c d e f b c d e f g b c d e f"]
    docs = spark.createDataFrame([(t, None, "x") for t in texts] * 2, "text string, traits int, votes string")
    got = quality_votes.verdicts(docs.withColumn("copy", F.col("text")).drop("traits", "votes")).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        t = r["traits"]
        assert (t["n_words"], t["word_chars"], t["n_symbols"], t["n_dup_lines"], t["n_repeat_words"],
                r["base_failed"]) == plain_counts(r["copy"])
    assert quality_votes.verdicts(docs).count() == len(got)  # the verdict replaces columns of the same names
    assert quality_votes.verdicts(docs.limit(0)).collect() == []
