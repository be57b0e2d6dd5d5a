"""Whiten embeddings: uncorrelated components of unit variance, by distributed block matrices.

Entries become whole multiples of a step, so that sums are exact and every run
gives the same result.  The centred rows form a block matrix; its transpose
times itself is the scatter matrix, whose size depends on the vectors' length
alone.  That one is decomposed locally, and the rows times the whitening matrix,
again by blocks, are the result.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import global_ordinal

#: Steps to one, and what is added to keep all entries above zero.
STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Rows and columns of a block, and blocks that one task multiplies.
BLOCK, TASK_BLOCKS = 1024, 64


def on_grid(embedding: Column, steps: int = STEPS, shift: int = SHIFT) -> Column:
    """Entries as whole numbers of steps; null if any entry is null or not finite."""
    values = embedding.cast("array<double>")
    finite = F.forall(values, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(values, lambda c: F.floor(c * steps).cast("long") + shift))


def _blocks(rows: DataFrame, n_rows: int, n_columns: int) -> BlockMatrix:
    """A block matrix of (index, values), kept by the executors, as each use of it reads it several times."""
    vectors = rows.select(F.col("index").cast("long").alias("index"), array_to_vector("values").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), n_rows, n_columns).toBlockMatrix(BLOCK, BLOCK).persist(StorageLevel.MEMORY_AND_DISK)


def _drop(matrix: BlockMatrix) -> None:
    matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)


def _scatter(rows: DataFrame, n_rows: int, n_columns: int) -> np.ndarray:
    """The transpose of the rows times the rows."""
    matrix = _blocks(rows, n_rows, n_columns)
    # The rows are what is summed over, so they are split among tasks and the small products added.
    tasks = -(-n_rows // (BLOCK * TASK_BLOCKS))
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    scatter = BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()
    _drop(matrix)
    return scatter


def _project(rows: DataFrame, n_rows: int, weights: np.ndarray) -> DataFrame:
    """(index, values) of the rows times a small matrix."""
    spark = rows.sparkSession
    small = spark.createDataFrame([(i, w) for i, w in enumerate(weights.tolist())], "index long, values array<double>")
    matrix, factor = _blocks(rows, n_rows, len(weights)), _blocks(small, *weights.shape)
    product = matrix.multiply(factor).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model).toDF("index", "vector")
    projected = found.select("index", vector_to_array("vector").alias("values")).checkpoint()
    _drop(matrix)
    _drop(factor)
    return projected


def whiten(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Whitened components of every usable vector, strongest first.

    Means and covariances count each distinct vector once, so copies don't
    weigh.  Columns: ``id``; ``n``, the distinct vectors; ``deviation``, the
    exact squared distance from the mean in steps, times n squared;
    ``whitened`` and ``explained``, by component, the latter the component's
    share of all variance; and ``identity_error``, the largest error of
    the result's covariance.

    Vectors that are null, empty, hold null or non-finite entries, or have
    another length than most are left out.  Repeated ids give a row each.
    Components without variance are left out as well, so equal vectors give
    empty lists, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(f"`{key}`").alias("id"), on_grid(F.col(f"`{embedding}`")).alias("x")).where("size(x) > 0")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return rows.select("id", F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened"), F.array().cast("array<double>").alias("explained"), F.lit(0.0).alias("identity_error"))
    size, total = lengths["size"], lengths["count"]
    numbered = global_ordinal(rows.where(F.size("x") == size), ["id"], "index").withColumn("index", F.col("index") - 1)
    distinct = numbered.groupBy("x").agg(F.min("index").alias("index")).checkpoint()
    n = distinct.count()
    sums = [r["sum"] for r in distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()]
    # n times the distance from the mean is a whole number.
    off = F.zip_with("x", F.from_json(F.lit(json.dumps(sums)), "array<long>"), lambda x, s: x * n - s)
    centred = F.transform(off, lambda o: o.cast("double") / n).alias("values")

    covariance = _scatter(distinct.select("index", centred), total, size) / n
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > max(variances.max(), 0) * size * np.finfo(float).eps * 10]
    if len(order):
        projected = _project(numbered.select("index", centred), total, directions[:, order] / np.sqrt(variances[order]))
        own = _scatter(projected.join(distinct.select("index"), "index"), total, len(order)) / n
        error = float(np.abs(own - np.eye(len(order))).max())
    else:
        projected, error = numbered.select("index", F.array().cast("array<double>").alias("values")), 0.0
    deviation = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda t, o: (t + o.cast("decimal(19,0)") * o.cast("decimal(19,0)")).cast("decimal(38,0)"))
    explained = F.from_json(F.lit(json.dumps((variances[order] / np.trace(covariance)).tolist())), "array<double>")
    return numbered.join(projected, "index").select("id", F.lit(n).cast("long").alias("n"), deviation.alias("deviation"), F.col("values").alias("whitened"), explained.alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest components of every embedding, one row for each."""
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    parts = found.select(F.col("id").alias("vec_id"), "n", F.col("deviation").cast("long").alias("deviation"), "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"), "identity_error")
