from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from streamkit.llm import minhash
from streamkit.llm.components import components


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def by_force(texts: dict, width: int) -> dict:
    """Least connected id of each text, comparing all texts that share a shingle."""
    sets = {i: shingles(t, width) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    seen = set()
    for group in holders.values():
        for k, a in enumerate(group):
            for b in group[k + 1:]:
                if (a, b) not in seen:
                    seen.add((a, b))
                    common = len(sets[a] & sets[b])
                    if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                        x, y = find(a), find(b)
                        root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in texts}


def test_query_matches_brute_force(spark, folder):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    want = by_force(texts, 4)
    rows = minhash.near_duplicate_documents(spark, folder).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows) and len(rows) == len(want)


@pytest.mark.parametrize("meet", [2048, 40])
def test_large_group_with_similarities_around_the_threshold(spark, monkeypatch, meet):
    monkeypatch.setattr(minhash, "MEET_AT_MOST", meet)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(160):
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(150)] = f"x{rng.random()}"
        texts[i] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = minhash.near_groups(docs, width=4).collect()
    assert {r["id"]: (r["n"], r["first_id"]) for r in rows} == by_force(texts, 4)


def _two_groups(rng, changed):
    """Two groups of 60 texts each; the groups differ in ``changed`` successive words."""
    bases = [[f"w{i}" for i in range(200)] for _ in range(2)]
    bases[1][50:50 + changed] = [f"v{i}" for i in range(changed)]
    return [" ".join([*base[:-1], f"end{rng.random()}"]) for base in bases for _ in range(60)]


def test_two_large_groups_just_below_the_threshold(spark):
    for changed, groups in ((20, 2), (15, 1)):  # 174 of 220 shingles in common at most, then 179 of 215
        texts = dict(enumerate(_two_groups(random.Random(1), changed)))
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
        got = {r["id"]: (r["n"], r["first_id"]) for r in minhash.near_groups(docs, width=4).collect()}
        assert got == by_force(texts, 4) and len({first for _, first in got.values()}) == groups

        sets = minhash.shingle_sets([t.encode() for t in texts.values()], 4)
        signs = np.array([minhash.signature(s, minhash._FINE_TURN).astype(np.uint8) for s in sets])
        group = np.repeat([0, 1], 60)
        assert len(minhash.joining_links(signs, group, np.zeros(120, int), sets, 80)) == 2 - groups


def test_odd_rows(spark):
    docs = spark.createDataFrame([(4, "One two", "r"), (4, "one TWO ", "r"), (2, "one two", None), (7, None, "r"), (8, " ", "r"),
                                  (None, "one two", "r"), (9, "two one", "r")], "doc_id long, text string, root string")
    rows = minhash.near_groups(docs).collect()
    assert sorted(((r["id"], r["n"], r["first_id"], r["kept"]) for r in rows), key=str) == sorted(
        [(4, 1, 2, False), (4, 1, 2, False), (2, 1, 2, True), (7, 0, 7, True), (8, 0, 8, True), (None, 1, 2, False),
         (9, 1, 9, True)], key=str)
    kept = minhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 4
    assert minhash.near_groups(docs.limit(0)).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(3, 39)]
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["root"] for r in got.collect()} == {
        **{i: 100 for i in range(100, 161)}, **{i: 3 for i in [3, *range(5, 40)]}}
