"""Embedding columns as whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scaled_vectors(df: DataFrame, vector_col: str, scale: int, offset: int = 0) -> tuple[DataFrame, int]:
    """Rows with a usable vector, its components as ``floor(scale * c) + offset`` in ``x``, and the dimension.

    A vector is unusable if it is null, holds a null, NaN or infinite component, or has
    another length than most.  Scaled components must fit 64 bits.
    """
    v = F.col(vector_col)
    sound = df.where(v.isNotNull() & F.forall(v, lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.lit(False))))
    usual = (sound.groupBy(F.size(v).alias("dims")).count()
             .orderBy(F.desc("count"), F.desc("dims")).first())
    dims = usual["dims"] if usual else 0
    x = F.transform(v, lambda c: F.floor(c.cast("double") * F.lit(float(scale))) + F.lit(offset))
    return sound.where(F.size(v) == dims).withColumn("x", x), dims
