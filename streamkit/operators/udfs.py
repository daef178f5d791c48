"""User-defined functions callable from SQL and from DataFrames.

* Scalar: ``hash_code(s)``, a string's JVM hash code times a factor in
  wrapping 32-bit arithmetic, registered as a SQL function so it runs in the
  JVM like any built-in.
* Table: ``split_tokens(s, sep)`` yields ``(token, len)`` rows and is used with
  ``LATERAL``.  The DataFrame form is an ``inline`` of a transformed split;
  the Python UDTF is registered for SQL users who want to call it by name.
* Aggregate: :class:`ColumnAggregate` describes a user aggregate by its
  accumulator fields and a finishing expression, so Spark can combine
  partial accumulators map-side.  ``MEAN`` is the sum / count mean.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.text import java_hash_code, java_split, utf16_length


def _hash_code_sql(arg: str, factor: int) -> str:
    """SQL text of the wrapping 32-bit hash code of ``arg`` times ``factor``."""
    units = f"encode({arg}, 'UTF-16BE')"
    unsigned = (f"aggregate(sequence(0, cast(octet_length({units}) / 2 as int) - 1), 0L, "
                f"(h, i) -> pmod(h * 31 + cast(conv(substring(hex({units}), i * 4 + 1, 4), 16, 10) as bigint), "
                f"4294967296L))")
    unsigned = f"(CASE WHEN octet_length({units}) = 0 THEN 0L ELSE {unsigned} END)"
    scaled = f"pmod({unsigned} * {int(factor)}L, 4294967296L)"
    return f"(CASE WHEN {scaled} >= 2147483648L THEN {scaled} - 4294967296L ELSE {scaled} END)"


def register_hash_code(spark: SparkSession, name: str = "hash_code", factor: int = 3) -> str:
    """Register ``name(s STRING) -> BIGINT`` as a temporary SQL function; returns the name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS BIGINT "
              f"RETURN {_hash_code_sql('s', factor)}")
    return name


def hash_code(c: Column | str, factor: int = 3) -> Column:
    """The DataFrame form of the scalar function."""
    return java_hash_code(c, factor)


def split_lateral(df: DataFrame, c: str, sep_regex: str) -> DataFrame:
    """Lateral inner join with the split table function: one row per (row, token).

    A row whose split is empty produces no row, as an inner lateral join does.
    """
    exploded = df.select("*", F.posexplode(java_split(c, sep_regex)).alias("pos", "token"))
    return exploded.withColumn("len", utf16_length("token"))


def register_split_udtf(spark: SparkSession, name: str = "split_tokens") -> str:
    """Register a Python UDTF ``name(s, sep)`` yielding ``(token, len)`` for use with ``LATERAL``."""
    import re

    from pyspark.sql.functions import udtf

    @udtf(returnType="token: string, len: int")
    class SplitTokens:
        def eval(self, s: str, sep: str):
            if s is None:
                return
            parts = re.split(sep, s)
            while parts and parts[-1] == "" and len(parts) > 1:
                parts.pop()
            if parts == [""] and re.search(sep, s):
                return
            for t in parts:
                yield t, len(t.encode("utf-16-le")) // 2

    spark.udtf.register(name, SplitTokens)
    return name


@dataclass(frozen=True)
class ColumnAggregate:
    """A user aggregate: accumulator fields as built-in aggregates plus a finishing expression.

    ``partials`` maps accumulator names to ``(fn, column)`` with ``fn`` one of
    sum, count, max, min.  Those merge associatively, which is what lets Spark
    pre-aggregate before the shuffle, merge partial results and maintain the
    accumulator as a running value.
    """

    partials: dict
    finish: Callable[[dict], Column]

    def aggregate(self) -> Column:
        fns = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
        return self.finish({n: fns[fn](c) for n, (fn, c) in self.partials.items()})


def mean_of(c: Column | str) -> ColumnAggregate:
    """Mean of the non-null values: accumulator (sum, count), result sum / count."""
    col = F.col(c) if isinstance(c, str) else c
    return ColumnAggregate(
        partials={"sum": ("sum", col), "count": ("count", col)},
        finish=lambda acc: acc["sum"] / acc["count"],
    )


def register_mean_udaf(spark: SparkSession, name: str = "mean_of") -> str:
    """Register a vectorised grouped mean (pandas UDF) callable from SQL as ``name(x)``."""
    @F.pandas_udf("double")
    def mean_udaf(v: pd.Series) -> float:
        v = v.dropna()
        return float(v.sum() / len(v)) if len(v) else None

    spark.udf.register(name, mean_udaf)
    return name
