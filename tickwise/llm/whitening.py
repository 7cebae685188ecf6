"""Whitening of embeddings: their first principal components, each scaled to variance one.

Entries are taken as fixed-point numbers.  Sums and deviations are then exact,
so they do not depend on how the table is partitioned, and rows are centred
before anything is multiplied.  The centred rows form a distributed block
matrix; its product with itself is the scatter, small enough for one machine's
eigenvectors, and its product with these gives the whitened rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.row_numbers import NUMBER, number_rows
from tickwise.llm.storage import Steps, documents_of

STEPS_TO_ONE = 1024
COMPONENTS = 8
BLOCK_ENTRIES = 1 << 21  # entries of a matrix block, at most


@dataclass
class Whitening:
    """Whitened rows, and what they were made with.

    ``rows`` has vec_id, deviation (squared distance from the mean, as the exact
    sum of (n x - S)^2 over the dimensions) and whitened, an array with an entry
    for each component.  ``explained`` is each component's share of the variance,
    ``identity_error`` the largest entry of the whitened rows' covariance less
    the identity.
    """

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float | None


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if len(batch):
            own = batch.column("x").flatten().to_numpy().reshape(len(batch), -1).sum(0)
            total = own if total is None else total + own
    if total is not None:
        yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "total"])


def _centre(n: int, sums: np.ndarray):
    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = batch.column("x").flatten().to_numpy().reshape(len(batch), -1) * n - sums
            wide = len(apart) and int(np.abs(apart).max()) ** 2 * len(sums) >= 1 << 63
            exact = apart.astype(object) if wide else apart
            deviation = pa.array([int(d) for d in (exact * exact).sum(1)], pa.decimal128(38, 0))
            vector = pa.FixedSizeListArray.from_arrays(pa.array((apart / n).ravel()), len(sums)).cast(pa.list_(pa.float64()))
            yield pa.record_batch([batch.column(NUMBER), batch.column("vec_id"), deviation, vector], [NUMBER, "vec_id", "deviation", "vector"])

    return centre


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors without missing or non-finite entries, of the length that most of them have, as fixed-point numbers."""
    e = F.col("embedding")
    sound = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(e.isNotNull() & sound & (F.size(e) > 0))
    usual = usable.groupBy(F.size(e).alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.where(F.size(e) == (usual["size"] if usual else 0))
    return usable.select("vec_id", F.transform(e, lambda x: F.floor(x.cast("double") * STEPS_TO_ONE)).alias("x"))


def _scatter(rows: BlockMatrix, parts: int) -> np.ndarray:
    """The product of the transposed matrix with itself, its long side summed in ``parts`` tasks.

    The Python method has no argument for this and would send all blocks to one task.
    """
    turned = rows.transpose()
    product = turned._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, turned.rowsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Project vectors (vec_id, embedding) on their principal components, each with variance one.

    Vectors that are NULL or empty, or hold NULL, NaN or infinite entries, are left
    out, and so are those of another length than most.  Components without any
    variance, as where all vectors are equal, have no whitened value: it is NULL.
    Ids may repeat or be NULL; every row is whitened on its own.
    """
    spark = vectors.sparkSession
    steps = Steps(spark, "whitening")
    numbered, n = number_rows(_usable(vectors), steps)
    if not n:
        empty = spark.createDataFrame([], "vec_id long, deviation decimal(38,0), whitened array<double>")
        return Whitening(empty, 0, [], None)
    totals = numbered.select("x").mapInArrow(_sums, "place int, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.array([r["total"] for r in totals.orderBy("place").collect()])
    schema = f"{NUMBER} long, vec_id long, deviation decimal(38,0), vector array<double>"
    centred = steps.store(numbered.mapInArrow(_centre(n, sums), schema), "centred")

    size = len(sums)
    indexed = MLUtils.convertVectorColumnsFromML(centred.select(NUMBER, array_to_vector("vector").alias("vector")), "vector")
    height = max(1, min(max(1024, n // 1000), BLOCK_ENTRIES // size))
    matrix = IndexedRowMatrix(indexed, n, size).toBlockMatrix(height, size).persist(StorageLevel.MEMORY_AND_DISK)
    parts = max(1, min(-(-n // height), spark.sparkContext.defaultParallelism))
    covariance = _scatter(matrix, parts) / n
    value, vector = np.linalg.eigh(covariance)
    value, vector = value[::-1][:components], vector[:, ::-1][:, :components]
    varied = int((value > value[0] * size * np.finfo(float).eps).sum())
    explained = [float(v / np.trace(covariance)) if varied else 0.0 for v in value]
    missing = F.array_repeat(F.lit(None).cast("double"), len(value) - varied)
    if not varied:
        return Whitening(centred.select("vec_id", "deviation", missing.alias("whitened")), n, explained, None)

    scale = vector[:, :varied] / np.sqrt(value[:varied])
    block = ((0, 0), Matrices.dense(size, varied, scale.ravel("F")))
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([block], 1), size, varied))
    rows = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened = steps.store(rows.select(F.col("index").alias(NUMBER), vector_to_array("vector").alias("whitened")), "whitened")
    matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)
    w = F.col("whitened")
    pairs = [(i, j) for i in range(varied) for j in range(i + 1)]
    products = whitened.agg(*[F.covar_pop(w[i], w[j]).alias(f"{i},{j}") for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for (i, j), c in zip(pairs, products))
    result = centred.select(NUMBER, "vec_id", "deviation").join(whitened, NUMBER)
    return Whitening(result.select("vec_id", "deviation", F.concat(w, missing).alias("whitened")), n, explained, error)


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each vector and component: the whitened value, with the figures of the whole table beside it.

    A deviation too large for a long is NULL.
    """
    result = whiten_vectors(documents_of(spark, folder, "embeddings"))
    shares = F.array(*[F.lit(v) for v in result.explained]).cast("array<double>")
    rows = result.rows.select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(result.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(result.identity_error).cast("double").alias("identity_error"),
    )
