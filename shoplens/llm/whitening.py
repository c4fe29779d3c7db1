"""Whitening of embeddings: uncorrelated components of unit variance.

The centred vectors form the rows of a distributed block matrix. Its product
with its own transpose is the scatter matrix, which has one row for each
dimension and is small enough to be decomposed on the driver. A second block
product projects all rows on the scaled eigenvectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import settle

#: Rows of a block: 2 MB for 64 dimensions.
ROWS_PER_BLOCK = 4096
#: Directions with less than this share of the variance count as having none.
LEAST_SHARE = 1e-13


class Whitening(NamedTuple):
    """What the distinct vectors of a table say about its components."""

    n: int
    sums: list
    components: np.ndarray  # one column each, already divided by its standard deviation
    explained: list[float]
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def number_rows(df: DataFrame) -> DataFrame:
    """Store ``df`` with a column ``index`` that counts its rows from 0."""
    stored = settle(df.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = stored.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    before = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    index = F.col("before") + F.col("place") - F.shiftleft("part", 33)
    numbered = stored.withColumn("part", part).join(F.broadcast(before), "part")
    return numbered.withColumn("index", index).drop("part", "place", "before")


def _matrix(numbered: DataFrame, mean: np.ndarray) -> BlockMatrix:
    """The vectors of ``numbered``, less their mean, as rows of a block matrix."""
    centred = F.zip_with("vector", F.lit(mean.tolist()), lambda x, m: x.cast("double") - m)
    rows = numbered.select("index", array_to_vector(centred).alias("row"))
    rows = MLUtils.convertVectorColumnsFromML(rows, "row")
    return IndexedRowMatrix(rows, numCols=len(mean)).toBlockMatrix(ROWS_PER_BLOCK, len(mean))


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """The product of the transposed matrix with itself.

    It is a single block, so the sum over all rows is split into parts. The
    Python method has no argument for that, the method it wraps does.
    """
    parts = max(rows.numRows() // ROWS_PER_BLOCK // 4, 1)
    wrapped = rows.transpose()._java_matrix_wrapper
    product = wrapped.call("multiply", rows._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def _project(spark: SparkSession, rows: BlockMatrix, components: np.ndarray) -> BlockMatrix:
    height, width = components.shape
    block = Matrices.dense(height, width, components.ravel(order="F"))
    return rows.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), height, width))


def learn_whitening(vectors: DataFrame, most: int = 16) -> Whitening | None:
    """Find up to ``most`` components of the distinct vectors in column ``vector``.

    All vectors must be usable and of one length. Components are ordered by
    falling variance; directions without any variance are left out. Without
    rows there is nothing to learn, and the result is None.
    """
    spark = vectors.sparkSession
    fitted = number_rows(vectors.select("vector").distinct())
    entries = fitted.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
    totals = sorted(entries.agg(F.sum("x").alias("sum"), F.count("*").alias("n")).collect())  # a row a dimension
    if not totals:
        return None
    n, sums = totals[0].n, [row["sum"] for row in totals]
    rows = _matrix(fitted, np.array([total / n for total in sums]))
    values, directions = np.linalg.eigh(_scatter(rows) / n)
    trace = values.sum()
    chosen = [k for k in np.argsort(-values)[:most] if values[k] > LEAST_SHARE * trace]
    if not chosen:
        return Whitening(n, sums, np.zeros((len(sums), 0)), [], 0.0)
    components = directions[:, chosen] / np.sqrt(values[chosen])
    covariance = _scatter(_project(spark, rows, components)) / n
    error = float(np.abs(covariance - np.eye(len(chosen))).max())
    return Whitening(n, sums, components, [float(values[k] / trace) for k in chosen], error)


def _block_rows(item) -> list[tuple[int, list[float]]]:
    (block, _), matrix = item
    return list(enumerate(matrix.toArray().tolist(), block * ROWS_PER_BLOCK))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add column ``whitened`` (one entry for each component) to ``vectors``.

    Column ``vector`` must hold usable vectors of the model's length. Repeated
    rows each give a row.
    """
    spark = vectors.sparkSession
    numbered = number_rows(vectors)
    if not model.explained or numbered.isEmpty():
        return numbered.drop("index").withColumn("whitened", F.array().cast("array<double>"))
    rows = _matrix(numbered, np.array([total / model.n for total in model.sums]))
    projected = _project(spark, rows, model.components).blocks.flatMap(_block_rows)
    whitened = spark.createDataFrame(projected, "index long, whitened array<double>")
    return numbered.join(whitened, "index").drop("index")


def whitened_embeddings(
    embeddings: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    steps: int = 64,
    shift: int = 1_000_000,
    most: int = 16,
) -> DataFrame:
    """Whiten embeddings on a grid of ``steps`` steps to a unit.

    Each entry c becomes the integer ``floor(steps * c) + shift``, so sums and
    distances are exact. Returns a row for each vector and component:
    ``vec_id``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation``
    (squared distance of n times the vector from the sum of all), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity).

    Vectors that are null or empty or hold null or non-finite entries take no
    part. Should lengths differ, only the most frequent one counts, the longer
    in a tie. Copies of a vector weigh no more than one, but all give rows, and
    so do rows with null or repeated ids. If all vectors are equal there are no
    components and no rows. Other columns are ignored.
    """
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(usable(F.col("vector")))
    length = F.size("vector")
    common = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    grid = F.transform("vector", lambda c: F.floor(steps * c) + F.lit(shift).cast("long"))
    rows = rows.where(length == (common.length if common else 0)).select("vec_id", grid.alias("vector"))
    model = learn_whitening(rows, most) or Whitening(0, [], np.zeros((0, 0)), [], 0.0)
    n, sums = F.lit(model.n).cast("long"), F.lit([int(x) for x in model.sums]).cast("array<long>")
    apart = F.zip_with("vector", sums, lambda x, total: x * n - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d).alias("deviation")
    explained = F.lit(model.explained).cast("array<double>").alias("explained")
    entries = F.posexplode(F.arrays_zip("whitened", explained)).alias("at", "entry")
    return whiten(rows, model).select("vec_id", deviation, entries).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("entry.whitened").alias("whitened"),
        F.col("entry.explained").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
