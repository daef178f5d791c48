"""Near-duplicate detection with circulant MinHash and exact verification.

A document is the set of its word shingles.  One permutation scatters the shingles over
a circle of 2**32 places; a second one, turned by one place for each coordinate, gives all
coordinates of the signature.  Bands of coordinates deal documents into buckets, where
similar ones meet.

Within a bucket only a spanning tree of the best estimates is proposed, not all pairs, and
each proposal is confirmed on the full shingle sets.  Confirmed links merge documents
into groups.  What may still be missing are links between groups that share a bucket:
there, documents of different groups are compared on their full sets until a link joins the groups,
and only joining links leave the bucket.  Estimates from eight times as many coordinates rule
most pairs out.  Documents with equal sets are one node from the start, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.components import components
from streamkit.llm.exact_dedup import located
from streamkit.llm.frequent_keys import join_groups
from streamkit.llm.word_hashes import mix, words
from streamkit.session import written

COORDINATES = 128
BANDS = 32
BAND_SIZE = 6
#: Estimates this far below the threshold, about four standard errors, rule a pair out.
MARGIN = 0.14
#: The same for the longer signatures that tell groups apart; of each coordinate they hold one byte.
FINE_COORDINATES = 1024
FINE_MARGIN = 0.05
#: Documents of a bucket that are compared with each other at a time, and the bytes of their shingles.
MEET_AT_MOST = 2048
MEET_BYTES = 32 << 20

_TURN = np.arange(COORDINATES, dtype=np.uint32)[:, None]
_FINE_TURN = np.arange(FINE_COORDINATES, dtype=np.uint32)[:, None]
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of ``width`` successive words; of all words if there are fewer."""
    h, _, n = words(texts)
    runs = np.zeros(max(0, len(h) - width + 1), np.uint64)
    for k in range(width):
        runs = runs * _MULTIPLIER + h[k:k + len(runs)]
    runs, out = mix(runs), []
    for end, count in zip(np.cumsum(n), n):
        if count >= width:
            out.append(np.unique(runs[end - count:end - width + 1]))
            continue
        whole = np.full(min(count, 1), count, np.uint64)
        for x in h[end - count:end]:
            whole = whole * _MULTIPLIER + x
        out.append(mix(whole))
    return out


def signature(shingles: np.ndarray, turn: np.ndarray = _TURN) -> np.ndarray:
    """The least place of any shingle under each turn of the second permutation."""
    first = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(turn), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(first), 1024):
        x = first[None, at:at + 1024] + turn
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        np.minimum(low, x.min(1), out=low)
    return low


def _describe(width: int):
    """Size, identity and signature of each text's shingle set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.slice(at, 256)
                sets = shingle_sets([t.as_py() for t in part["text"]], width)
                nodes = [mix(s).sum().tobytes() + (mix(s ^ _MULTIPLIER)).sum().tobytes() if len(s) else None for s in sets]
                signs = np.array([signature(s) for s in sets]).view(np.int32)
                ends = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["at"], pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.binary()),
                     pa.ListArray.from_arrays(ends, pa.array(signs.ravel()))], ["id", "at", "n", "node", "signature"])
    return describe


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.slice(at, 256)
                found = [s.tobytes() for s in shingle_sets([t.as_py() for t in part["text"]], width)]
                yield pa.RecordBatch.from_arrays([part["node"], pa.array(found, pa.binary())], ["node", "shingles"])
    return sets


def _fine_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        signs = [signature(np.frombuffer(s.as_buffer(), np.uint64), _FINE_TURN).astype(np.uint8).tobytes() for s in b["shingles"]]
        yield b.append_column("signature", pa.array(signs, pa.binary()))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["signature"].combine_chunks().flatten().to_numpy()
    return flat.reshape(len(table), COORDINATES)


def _pairs(table: pa.Table, pairs: list[tuple[int, int]]) -> pa.Table:
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table([table["node"].take(pa.array(a)), table["node"].take(pa.array(b))], names=["a", "b"])


def spanning_tree(signs: np.ndarray, least: float) -> list[tuple[int, int]]:
    """The best-estimated links that join the signatures, leaving out estimates below ``least``."""
    best, parent = np.full(len(signs), -1.0), np.zeros(len(signs), int)
    left, now, links = np.ones(len(signs), bool), 0, []
    for _ in range(len(signs) - 1):
        left[now], best[now] = False, -2
        alike = (signs == signs[now]).mean(1)
        better = left & (alike > best)
        best[better], parent[better] = alike[better], now
        now = int(np.argmax(best))
        if best[now] >= least:
            links.append((parent[now], now))
    return links


def overlap(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(x) + len(y) - common)


def joining_links(signs: np.ndarray, group: np.ndarray, side: np.ndarray, sets: list[np.ndarray],
                  percent: int) -> list[tuple[int, int]]:
    """Links that join different groups, one for each two that meet.

    Every pair from different groups, and different sides if there are two, is compared on the full sets
    unless its estimate is clearly too low.  Once a link has joined two groups, they are one.
    """
    links, group, two = [], group.copy(), len(np.unique(side)) > 1
    least = percent / 100 - FINE_MARGIN
    for i in range(len(signs) - 1):
        other = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        if two:
            other = other[side[other] != side[i]]
        for j in other[(signs[other] == signs[i]).mean(1) >= least].tolist():
            if group[j] != group[i] and overlap(sets[i], sets[j], percent):
                group[group == group[j]] = group[i]
                links.append((i, j))
    return links


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets overlap in at least ``percent`` of their union."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [overlap(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair), percent) for pair in zip(batch["x"], batch["y"])]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = [sets.select(F.col("node").alias(n), F.col("shingles").alias(s)) for n, s in (("a", "x"), ("b", "y"))]
    rows = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "x", "y")
    return written(rows.mapInArrow(confirm, "a binary, b binary"), "confirmed")


def near_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Group documents connected by links of ``percent`` or more shared shingles.

    Returns one row per input row: ``id``, ``n`` (distinct shingles), ``first_id`` (the least
    id of its group), ``kept`` and the locator ``at``.  Null and empty texts have no shingles and
    are linked with nothing, each a group of its own.  Of repeated rows with the least id one
    is kept; a null id loses against any other.  An empty table gives no rows.
    """
    least = percent / 100 - MARGIN
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = located(docs).select(F.col(id_col).alias("id"), F.col("__at").alias("at"), text.alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    described = written(rows.mapInArrow(
        _describe(width), f"id {kinds['id']}, at {kinds['at']}, n long, node binary, signature array<int>"), "signatures")

    nodes = described.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("at", "signature")).alias("one")).select("node", "one.*")
    choices = [np.random.default_rng(b).choice(COORDINATES, BAND_SIZE, replace=False) for b in range(BANDS)]
    keys = F.array(*(F.xxhash64(F.lit(b), *(F.col("signature")[int(i)] for i in c)) for b, c in enumerate(choices)))
    members = nodes.select("node", F.explode(keys).alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("a"), F.max("node").alias("b"))
    sizes = written(sizes.where("size > 1"), "buckets")
    members = written(members.join(sizes.select("bucket", "size"), "bucket"), "members")
    alone = nodes.join(members.select("node").distinct(), "node")
    alone = written(alone, "candidates")
    texts = rows.select("at", "text").join(alone.select("at", "node").hint("merge"), "at").select("node", "text")
    sets = written(texts.mapInArrow(_sets(width), "node binary, shingles binary"), "shingles")
    signs = alone.select("node", "signature")

    parts = F.ceil(F.col("size") / MEET_AT_MOST)
    crowded = (members.where("size > 2").withColumn("part", F.pmod(F.xxhash64("node"), parts))
               .join(signs, "node").select("bucket", "part", "node", "signature"))
    trees = crowded.groupBy("bucket", "part").applyInArrow(
        lambda t: _pairs(t, spanning_tree(_matrix(t), least)), "a binary, b binary")
    pairs = sizes.where("size = 2").select("a", "b").union(trees).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = confirmed(pairs.distinct(), sets, percent)
    groups = written(components(links), "groups")

    grouped = (members.where("size > 2").join(groups, "node", "left")
               .select("bucket", "node", F.coalesce("root", "node").alias("root")))
    mixed = grouped.groupBy("bucket").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a != b").select("bucket")
    grouped = written(grouped.join(mixed, "bucket"), "mixed")
    known = written(sets.join(grouped.select("node").distinct(), "node").mapInArrow(
        _fine_signatures, "node binary, shingles binary, signature binary"), "signatures")
    grouped = grouped.join(known.select("node", F.length("shingles").alias("bytes")), "node")
    rooms = grouped.groupBy("bucket").agg(F.greatest(
        F.ceil(F.count("*") / MEET_AT_MOST), F.ceil(F.sum("bytes") / MEET_BYTES)).alias("parts"))
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                           lambda o: F.struct(F.least(o, F.col("side")).alias("i"), F.greatest(o, F.col("side")).alias("j")))
    blocks = (grouped.join(rooms, "bucket").withColumn("side", F.pmod(F.xxhash64("node"), F.col("parts")))
              .withColumn("meet", F.explode(meetings))
              .join(known, "node").select("bucket", "meet", "side", "node", "root", "signature", "shingles"))

    def compare(t: pa.Table) -> pa.Table:
        group = np.unique(np.array(t["root"].to_pylist(), "S16"), return_inverse=True)[1]
        signs = np.frombuffer(b"".join(t["signature"].to_pylist()), np.uint8).reshape(len(t), FINE_COORDINATES)
        found = [np.frombuffer(v.as_buffer(), np.uint64) for v in t["shingles"]]
        return _pairs(t, joining_links(signs, group, t["side"].to_numpy(), found, percent))

    more = written(blocks.groupBy("bucket", "meet").applyInArrow(compare, "a binary, b binary"), "joining")
    groups = written(components(more.union(groups.select("node", "root"))), "groups")

    placed = written(described.drop("signature").join(groups, "node", "left").withColumn(
        "root", F.coalesce("root", "node", F.encode(F.concat_ws("#", "at.file", "at.row"), "utf-8"))), "placed")
    first = written(placed.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "at")).alias("first"),
                                               F.count("*").alias("members")), "first")
    return join_groups(placed, first, "root", "members").select(
        "id", "n", F.col("first.id").alias("first_id"), (F.col("at") == F.col("first.at")).alias("kept"), "at")


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns unchanged."""
    docs = located(docs)
    lost = written(near_groups(docs.drop("__at"), width, percent).where("not kept").select(F.col("at").alias("__at")), "near")
    return docs.join(lost.hint("merge"), "__at", "left_anti").drop("__at")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words and 80 percent overlap."""
    return near_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4).select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("first_id").alias("component_id"), "kept")
