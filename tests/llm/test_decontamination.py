from __future__ import annotations

import random

import numpy as np

from streamkit.llm import decontamination as d


def distance(item, text):
    """Least edit distance of ``item`` to a stretch of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def test_nearest_stretch_matches_plain_recurrence():
    rng = np.random.default_rng(1)
    for _ in range(300):
        item, text = rng.integers(0, 4, rng.integers(1, 9)), rng.integers(0, 4, rng.integers(0, 20))
        edits, start, end = d.nearest_stretch(item, text)
        assert edits == distance(item, text) == distance(item, text[start:end])


def edited(rng, item, edits):
    copy = list(item)
    for _ in range(edits):
        at = rng.randrange(len(copy))
        copy[at:at + 1] = rng.choice([[], ["new"], [copy[at], "more"]])
    return copy


def test_items_of_every_length_are_found_at_the_full_number_of_edits():
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(5000)]
    planted = missed = 0
    for n in [*range(1, 31), 45, 70, 150]:
        items = [rng.sample(vocabulary, n) for _ in range(150)]
        texts = [" ".join([*rng.sample(vocabulary, rng.randint(0, 50)), *edited(rng, item, n // 5), *rng.sample(vocabulary, 9)]).encode()
                 for item in items]
        found = {(t, i) for t, i, *_ in d.Items(list(range(150)), [" ".join(i).encode() for i in items]).find(texts)}
        lost = sum((i, i) not in found for i in range(150))
        assert lost <= 4, (n, lost)
        planted, missed = planted + 150, missed + lost
    assert missed <= planted / 100


def test_matches_are_those_of_a_comparison_of_all_pairs():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [rng.choices(vocabulary, k=rng.randint(1, 30)) for _ in range(40)]
    texts = [[*rng.choices(vocabulary, k=rng.randint(0, 30)), *edited(rng, item, rng.randint(0, len(item) // 4)),
              *rng.choices(vocabulary, k=rng.randint(0, 30))] for item in items]
    want = {(t, i) for t, text in enumerate(texts) for i, item in enumerate(items) if distance(item, text) <= d.allowed(len(item))}
    found = {(t, i) for t, i, *_ in d.Items(list(range(40)), [" ".join(i).encode() for i in items]).find([" ".join(t).encode() for t in texts])}
    assert found <= want and len(found) >= 0.99 * len(want) and len(want) > 40


def test_prose_without_items_matches_nothing():
    rng = random.Random(2)
    prose = lambda n: " ".join(f"word{int(3000 ** rng.random())}" for _ in range(n)).encode()
    index = d.Items(list(range(60)), [prose(rng.randint(13, 70)) for _ in range(60)])
    assert index.find([prose(400) for _ in range(200)]) == []


def test_documents_that_contain_an_item(spark, folder):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = {r["item_id"]: r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    verbatim = {(i, k) for i, t in docs.items() for k, item in items.items() if item in t}
    rows = d.leaked_items(spark, folder).collect()
    found = {(r["doc_id"], r["item_id"]) for r in rows}
    assert len(found) == len(rows) and verbatim <= found and verbatim


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(d, "BLOCK_BYTES", 200)
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, f"x {item}. y", "i"), (1, f"x {item}. y", "i"), (None, item, None), (3, None, "i"), (4, "", "i")],
                                 "doc_id long, text string, item string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, ""), (5, item)], "item_id long, text string")
    rows = d.leaks(docs, benchmark).collect()
    assert sorted((str(r["id"]), r["item"], r["edits"]) for r in rows) == [("1", 1, 0)] * 2 + [("1", 5, 0)] * 2 + [("None", 1, 0), ("None", 5, 0)]
    kept = d.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4]
    numbered = benchmark.withColumn("item_id", benchmark["item_id"].cast("int"))
    assert {r["item"] for r in d.leaks(docs, numbered).collect()} == {1, 5}
    # Made-up rows with null and equal ids, of which one each holds the item.
    unclear = spark.createDataFrame([(None, item), (None, "clean"), (7, item), (7, "clean too")], "doc_id long, text string")
    assert sorted(r["text"] for r in d.drop_leaks(unclear, benchmark).collect()) == ["clean", "clean too"]
    assert d.leaks(docs.limit(0), benchmark).collect() == [] == d.leaks(docs, benchmark.limit(0)).collect()


def test_items_of_a_few_words_are_found_as_they_are():
    items = [b"Who wrote Faust?", b"", b"What is the capital city of the country of Peru", b"Osmium"]
    texts = [b"Quiz: who wrote faust - Goethe", b"who wrote the faust", b"what is the capital city of the country of peru?", b"of osmium", b"what is the capital of Peru"]
    assert d.Items(list(range(4)), items).find(texts) == [(0, 0, 0, 1, 3), (2, 2, 0, 0, 10), (3, 3, 0, 1, 1)]
    assert d.Items([0], [b"wrote faust"]).find([b"who wrote", b"faust"]) == []
