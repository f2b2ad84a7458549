"""Clusters of integer vectors around centroids, with distances read from tables.

Quantised vectors have few different values in each dimension.  So the
squared difference of every occurring value to every centroid is tabulated,
and a distance is a sum of table entries: exact whole numbers throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import written

#: Vectors whose distances are summed at once.
BLOCK = 8192


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (of equal ones the first) and its squared distance."""
    clusters, distances = [], []
    for begin in range(0, len(vectors), BLOCK):
        block = vectors[begin : begin + BLOCK]
        sums = np.zeros((len(block), len(centroids)), np.int64)
        for dimension, column in enumerate(block.T):
            values, places = np.unique(column, return_inverse=True)
            table = (values[:, None] - centroids[:, dimension]) ** 2
            sums += table[places]
        clusters.append(np.argmin(sums, axis=1))
        distances.append(sums[np.arange(len(block)), clusters[-1]])
    return np.concatenate(clusters), np.concatenate(distances)


def _matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def _sums(centroids: np.ndarray):
    """Componentwise sums and sizes of the clusters, over all vectors of a task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["components"], centroids.shape[1])
                clusters, _ = nearest(vectors, centroids)
                order = np.argsort(clusters, kind="stable")
                used, first = np.unique(clusters[order], return_index=True)
                totals[used] += np.add.reduceat(vectors[order], first, axis=0)
                members += np.bincount(clusters, minlength=len(centroids))
        yield pa.record_batch({"place": pa.array(range(totals.size), pa.int32()), "total": pa.array(totals.ravel()), "members": pa.array(np.repeat(members, centroids.shape[1]))})

    return add


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                clusters, distances = nearest(_matrix(batch["components"], centroids.shape[1]), centroids)
                yield pa.record_batch({"id": batch["id"], "cluster": pa.array(clusters.astype(np.int32)), "distance": pa.array(distances)})

    return assign


def quantised(frame: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``components``: the vectors with so many finite components, each times ``scale``, rounded down.

    Others are left out.  A component too large for exact distances is an error.
    """
    most = 2 ** ((62 - (dimensions - 1).bit_length()) // 2 - 1)
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    whole = F.transform(vector, lambda x: F.when(F.abs(x * scale) < most, F.floor(x * scale).cast("int")).otherwise(F.raise_error(F.lit(f"a component is not within {most / scale}")).cast("int")))
    return frame.where((F.size(vector) == dimensions) & finite).select(F.col(id_column).alias("id"), whole.alias("components"))


def cluster_vectors(
    frame: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, dimensions: int = 64, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Each vector's nearest centroid after so many rounds of assigning vectors and averaging clusters.

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:id``; fewer vectors give fewer clusters.  A mean is rounded down,
    and a cluster without vectors keeps its centroid.  Only the centroids and
    the clusters' sums pass through the driver.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all vectors)
    and ``centroid_sha256`` (of the centroid's components, comma-joined).
    Rows that repeat an id count each; null ids come last in the first choice.
    """
    spark = frame.sparkSession
    vectors = written(quantised(frame, id_column, vector_column, dimensions, scale))
    turn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(turn.asc_nulls_last(), "components").limit(clusters).collect()
    centroids = np.array([row.components for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        sums = vectors.select("components").mapInArrow(_sums(centroids), "place int, total long, members long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
        moved = centroids.ravel().copy()
        for row in sums.where("members > 0").collect():
            moved[row.place] = row.total // row.members
        centroids = moved.reshape(centroids.shape)
    kind = vectors.schema["id"].dataType.simpleString()
    assigned = written(vectors.mapInArrow(_assign(centroids), f"id {kind}, cluster int, distance long") if len(centroids) else vectors.selectExpr("id", "0 as cluster", "0L as distance"))
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    found = assigned.join(F.broadcast(about), "cluster")
    return found.select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
