"""Exact integer k-means whose distance tests are filtered by principal components.

Vectors are rotated to the axes of greatest variance.  Each keeps its leading coordinates and
the norm of the rest: by the triangle inequality, the squared distance of the leading parts
plus the squared difference of the two norms is never above the true squared distance.  Only centroids
that this bound leaves in question are compared with the vector, in integers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineworks.session import materialize, scratch_path

LEADING = 16
LARGEST = 1 << 26  # of a scaled component, so that squared distances fit 64 bits
BLOCK_ROWS = 4_096


def scaled(vector: Column, dimensions: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component; NULL unless there are ``dimensions``, all finite and under ``LARGEST``."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return F.when((F.size(vector) == dimensions) & fits, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class Rotation:
    mean: np.ndarray
    axes: np.ndarray  # the leading ones, one in each column

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Leading coordinates, then the norm of what they leave."""
        vectors = vectors - self.mean
        leading = vectors @ self.axes
        rest = np.maximum((vectors**2).sum(axis=1) - (leading**2).sum(axis=1), 0.0)
        return np.column_stack([leading, np.sqrt(rest)])


def principal_axes(rows: DataFrame, dimensions: int, leading: int = LEADING) -> Rotation:
    """The ``leading`` axes of greatest variance over all ``vector`` rows.

    Every task adds up its own products; the driver receives one number for each pair of dimensions.
    """

    def products(batches):
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            vectors = matrix(batch.column("vector"), dimensions).astype(np.float64)
            vectors = np.column_stack([vectors, np.ones(len(vectors))])
            total += vectors.T @ vectors
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    added = rows.select("vector").mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros((dimensions + 1) ** 2)
    total[added.place] = added.total
    total = total.reshape(dimensions + 1, -1)
    n = max(total[-1, -1], 1.0)
    mean = total[-1, :-1] / n
    return Rotation(mean, np.linalg.eigh(total[:-1, :-1] / n - np.outer(mean, mean))[1][:, ::-1][:, :leading])


def nearest_centroids(vectors: np.ndarray, places: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid to each vector and the squared distance, ties to smaller numbers.

    ``vectors`` and ``centroids`` are integers, ``places`` the rotated vectors.
    """
    rotated = rotation.apply(centroids.astype(np.float64))
    norms = (places**2).sum(axis=1)[:, None] + (rotated**2).sum(axis=1)
    bounds = norms - 2 * places @ rotated.T
    bounds -= 1e-9 * norms + 1e-6  # more than rounding can add
    likely = bounds.argmin(axis=1)
    known = ((vectors - centroids[likely]) ** 2).sum(axis=1)
    row, number = np.nonzero(bounds <= known[:, None])
    distance = ((vectors[row] - centroids[number]) ** 2).sum(axis=1)
    start = np.searchsorted(row, np.arange(len(vectors)))
    least = np.minimum.reduceat(distance, start) if len(row) else distance
    number[distance > least[row]] = len(centroids)
    return (np.minimum.reduceat(number, start) if len(row) else number), least


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2, leading: int = LEADING) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` per vector of ``vec_id, embedding``.

    Components become the integers ``floor(scale * x)``.  Vectors of other lengths than
    ``dimensions``, with NULL or non-finite components, or too large for 64-bit distances take no part.
    Centroids start as the ``k`` vectors (all, if fewer) whose ids have the least hashes; in every round
    they move to the floor of their vectors' mean, and empty ones stay.  Repeated rows count each.  The
    result doesn't depend on how rows are spread: sums are integers and ties go to the smaller number.
    """
    spark = vectors.sparkSession
    stored = scratch_path(spark, "vectors")
    given = vectors.select("vec_id", scaled(F.col("embedding"), dimensions, scale).alias("vector")).where("vector is not null")
    given.write.parquet(stored)
    rows = spark.read.parquet(stored)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").toArrow()
    centroids = matrix(first["vector"], dimensions).astype(np.int64)
    rotation = principal_axes(rows, dimensions, leading)
    places = scratch_path(spark, "rotated")
    _rotated(rows, rotation).write.parquet(places)
    rows = spark.read.parquet(places)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids, rotation)
    found = materialize(_assigned(rows, centroids, rotation))
    names = [T.StructField("cluster", T.IntegerType()), T.StructField("centroid_sha256", T.StringType())]
    texts = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], T.StructType(names))
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).toPandas()
    inertia = spark.createDataFrame(
        [(int(c), int(d), int(inertia.cluster_inertia.sum())) for c, d in inertia.itertuples(index=False)], "cluster int, cluster_inertia long, inertia long"
    )
    about = inertia.join(texts.withColumn("centroid_sha256", F.sha2("centroid_sha256", 256)), "cluster")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _rotated(rows: DataFrame, rotation: Rotation) -> DataFrame:
    schema = T.StructType([*rows.schema.fields, T.StructField("place", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                places = rotation.apply(matrix(batch.column("vector"), len(rotation.mean)).astype(np.float64))
                offsets = np.arange(len(places) + 1, dtype=np.int32) * places.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, places.ravel())], names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


def _blocks(batches, centroids: np.ndarray, rotation: Rotation):
    """Each run of rows with its integer vectors, their nearest centroids and distances."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            vectors = matrix(block.column("vector"), len(rotation.mean)).astype(np.int64)
            places = matrix(block.column("place"), rotation.axes.shape[1] + 1)
            yield block, vectors, *nearest_centroids(vectors, places, centroids, rotation)


def _moved(rows: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """One round: every task adds up its vectors by centroid; only these sums are shuffled."""
    k, dimensions = centroids.shape

    def sums(batches):
        total = np.zeros((k, dimensions + 1), np.int64)
        for _, vectors, number, _ in _blocks(batches, centroids, rotation):
            np.add.at(total, number, np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    added = rows.select("vector", "place").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros(centroids.size + k, np.int64)
    total[added.place] = added.total
    total = total.reshape(k, -1)
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)


def _assigned(rows: DataFrame, centroids: np.ndarray, rotation: Rotation) -> DataFrame:
    schema = T.StructType([rows.schema["vec_id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def run(batches):
        for block, _, number, distance in _blocks(batches, centroids, rotation):
            yield pa.RecordBatch.from_arrays([block.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)], names=schema.fieldNames())

    return rows.mapInArrow(run, schema)
