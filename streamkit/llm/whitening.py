"""Whitened embeddings from distributed block matrices.

Whitening turns vectors so that their components are uncorrelated and all have variance
one.  The centred vectors become the rows of a block matrix.  Its transpose times
itself is the scatter matrix, which is as small as the dimension squared, so its
eigenvectors are found on the driver.  The block matrix times the scaled eigenvectors
projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.llm.vectors import scaled_vectors
from streamkit.session import written

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
ROWS_PER_BLOCK = 8192
#: Directions with less than this share of the largest variance are rounding noise.
NO_VARIANCE = 1e-12


def numbered(rows: DataFrame) -> DataFrame:
    """``rows``, stored, with a gapless ``index`` from 0."""
    stored = written(rows.withColumn("__at", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("__at", 33)  # the upper bits of the id name the task that wrote the row
    earlier = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.groupBy(task.alias("__task")).count()
              .select("__task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__first")))
    return (stored.withColumn("__task", task).join(F.broadcast(starts), "__task")
            .withColumn("index", F.col("__first") + F.col("__at").bitwiseAND((1 << 33) - 1))
            .drop("__at", "__task", "__first"))


def block_matrix(rows: DataFrame, columns: int) -> BlockMatrix:
    """The rows (``index``, ``values``) as blocks of whole rows."""
    vectors = rows.select("index", array_to_vector("values").alias("values"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "values")).toBlockMatrix(ROWS_PER_BLOCK, columns)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself."""
    # Python's multiply() has no number of splits and would send every block to one task.
    splits = -(-matrix.numRows() // ROWS_PER_BLOCK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def project(matrix: BlockMatrix, weights: np.ndarray) -> DataFrame:
    """Rows of ``matrix`` times ``weights``: ``index``, ``values``."""
    block = Matrices.dense(*weights.shape, weights.ravel(order="F").tolist())
    spark = SparkSession.active()
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), *weights.shape)
    rows = matrix.multiply(right).toIndexedRowMatrix()
    # The same rows as rows.rows, without a way through Python.
    frame = callMLlibFunc("getIndexedRows", rows._java_matrix_wrapper._java_model)
    return frame.select("index", vector_to_array("vector").alias("values"))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> tuple[DataFrame, int, np.ndarray, float]:
    """Project all usable vectors on their strongest ``components``, each scaled to variance one.

    Returns the rows (``id``, ``deviation``, ``values``), their number, the share of the variance that
    each component explains, and the largest difference between the covariance of ``values`` and the
    identity.  ``deviation`` is the squared distance from the mean times the squared number of rows, an exact
    whole number.  Vectors count in whole steps of ``1 / SCALE``; see
    :func:`streamkit.llm.vectors.scaled_vectors` for those that are left out.  Repeated rows
    and null ids count like all others.  Directions without variance are no components, so one vector,
    or equal ones, give empty ``values``; an empty table gives no rows.
    """
    usable, dims = scaled_vectors(vectors, vector_col, SCALE, OFFSET)
    rows = numbered(usable.select(F.col(id_col).alias("id"), "x"))
    n, *sums = rows.agg(F.count("*"), *(F.sum(F.get("x", F.lit(i))) for i in range(dims))).first()
    if not n or not dims:
        nothing = F.array().cast("array<double>").alias("values")
        return rows.select("id", F.lit(0).cast("decimal(38,0)").alias("deviation"), nothing), n, np.zeros(0), 0.0
    total = F.split(F.lit(",".join(map(str, sums))), ",").cast("array<long>")
    apart = F.zip_with("x", total, lambda x, s: x * F.lit(n) - s)  # exact, so that the offset costs no digits
    big = "decimal(38,0)"
    squares = F.aggregate(apart, F.lit(0).cast(big), lambda a, d: (
        a + (d.cast("decimal(19,0)") * d.cast("decimal(19,0)"))).cast(big))
    rows = rows.select("index", "id", squares.alias("deviation"), F.transform(apart, lambda d: d / F.lit(n)).alias("values"))
    centred = written(rows, "centred")
    matrix = block_matrix(centred, dims)
    variances, directions = np.linalg.eigh(scatter(matrix) / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    strong = int((variances[:components] > max(variances[0], 0) * NO_VARIANCE).sum())
    if not strong:
        return centred.select("id", "deviation", F.slice("values", 1, 0).alias("values")), n, np.zeros(0), 0.0
    projected = written(project(matrix, directions[:, :strong] / np.sqrt(variances[:strong])), "projected")
    covariance = scatter(block_matrix(projected, strong)) / n
    out = centred.select("index", "id", "deviation").join(projected, "index").drop("index")
    return out, n, variances[:strong] / variances.sum(), float(np.abs(covariance - np.eye(strong)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row per embedding and component: the whitened value, and how much the component explains."""
    rows, n, explained, error = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    shares = F.split(F.lit(",".join(map(repr, explained.tolist()))), ",")
    return rows.select("id", F.col("deviation").cast("long"), F.posexplode("values").alias("at", "whitened")).select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).cast("double").alias("explained"), F.lit(error).alias("identity_error"))
