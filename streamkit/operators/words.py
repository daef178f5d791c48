"""Word counts: batch totals, running counts per occurrence and bounded-memory heavy hitters.

Lines split on the single character ``' '`` like ``String.split(" ")``:
trailing empty tokens are dropped, other empty tokens (two spaces in a row, a
leading space) are words, and an empty line gives one empty word.  Tokens
are verbatim: case, punctuation, tabs, carriage returns and Unicode form all
matter.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamkit.functions.text import java_split
from streamkit.operators.scan import ordered_scan

#: Successive lines whose words are counted together before the counts are carried on.
BUCKET_LINES = 1 << 18


def tokens(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(java_split(value, " ")).alias("pos", "word"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(word, cnt)`` over all lines; partial counts combine map-side before the shuffle."""
    words = lines.select(F.explode(java_split(value, " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def lines_before(lines: DataFrame) -> DataFrame:
    """``(file_name, _before)``: the number of lines in files of lower name, one row per file."""
    per_file = lines.groupBy("file_name").agg(F.max("line_no").alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1))
    return per_file.select("file_name", F.coalesce(before, F.lit(0)).alias("_before"))


def running_word_count(lines: DataFrame, value: str = "value",
                       bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """For every token occurrence, how often its word occurred so far in (file_name, line_no, pos) order.

    Frequent words are heavily skewed, so the count is a distributed ordered
    scan rather than a per-word window.  Its buckets hold ``bucket_lines``
    successive lines: many small files, or a part of a large one.
    """
    placed = lines.join(lines_before(lines), "file_name").withColumn(
        "_part", F.floor((F.col("_before") + F.col("line_no")) / bucket_lines))
    toks = tokens(placed, value, keep=("file_name", "line_no", "_part"))
    counted = ordered_scan(toks, ["word"], ["file_name", "line_no", "pos"], F.col("_part"),
                           running={"cnt": ("count", F.lit(1))})
    return counted.select("file_name", "line_no", "pos", "word", "cnt")


def _reduce(counts: dict, m: int) -> dict:
    """Keep at most ``m`` counters: subtract the (m+1)-th largest count from all."""
    if len(counts) <= m:
        return counts
    cut = sorted(counts.values(), reverse=True)[m]
    return {w: c - cut for w, c in counts.items() if c > cut}


def _partition_summaries(m: int):
    def run(batches):
        summary: dict = {}
        for pdf in batches:
            for w, c in pdf["word"].value_counts().items():
                summary[w] = summary.get(w, 0) + int(c)
            summary = _reduce(summary, m)
        yield pd.DataFrame({"word": pd.Series(list(summary), dtype="object"),
                            "c": pd.Series(list(summary.values()), dtype="int64")})
    return run


def heavy_hitters(lines: DataFrame, k: int, value: str = "value") -> DataFrame:
    """Words whose count exceeds a ``1/k`` share of all tokens, with estimates, in bounded memory.

    Each partition keeps a Misra-Gries summary of ``m = 2k`` counters, merged
    batch by batch; the counters are then added up per word by an ordinary
    aggregation.  A partition of ``n`` tokens undercounts a word by at most
    ``n / (m + 1)``, so the sums never exceed the true count and miss at most
    ``N / (m + 1)`` of it.  Reporting sums above ``N/k - N/(m+1)`` finds every
    word above ``N/k`` and none below ``N/(2k)``.
    """
    m = 2 * k
    words = java_split(value, " ")
    parts = lines.select(F.explode(words).alias("word")).mapInPandas(_partition_summaries(m), "word string, c long")
    total = lines.agg(F.sum(F.array_size(words))).scalar()
    return (parts.groupBy("word").agg(F.sum("c").alias("est_cnt"))
            .filter(F.col("est_cnt") > total * F.lit(1 / k - 1 / (m + 1))))


def heavy_threshold_bounds(total: int, k: int) -> tuple[float, float]:
    """The ``(must_report_above, never_report_below)`` counts for ``total`` tokens."""
    return total / k, total / (2 * k)

