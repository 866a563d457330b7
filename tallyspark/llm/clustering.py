"""Clusters of embedding vectors around centroids, found by Orchard's search.

Every centroid keeps a list of all centroids, nearest first. A vector starts at
one centroid and walks along its list. As soon as it meets a closer centroid, it
jumps to that one's list; centroids met before are skipped. No better centroid
can follow once the list's next one is strictly more than twice as far from the
current centroid as the vector is.

Vectors become whole numbers first, so distances, means and ties are exact and
don't depend on how Spark deals out the rows. A round sends one sum per task and
cluster through the shuffle, and only the centroids reach the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .rows import durable

DIMENSIONS = 64
# Scaled components beyond this could overflow a distance of 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = 64) -> DataFrame:
    """(vec_id, vector): embeddings with each component x as the whole number floor(scale * x).

    Left out are embeddings of another length, those with a NULL or non-finite
    component, and those with one beyond ``LARGEST`` after scaling.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    return (vectors.select("vec_id", scaled.alias("scaled"))
            .where((F.size("scaled") == dimensions)
                   & F.forall("scaled", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)))
            .select("vec_id", F.transform("scaled", lambda x: F.floor(x)).alias("vector")))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid for each vector (of equal ones the smallest), and its squared distance."""
    between = ((centroids[:, None] - centroids[None]) ** 2).sum(2)
    neighbours = np.argsort(between, axis=1, kind="stable")
    count = len(vectors)
    here, step = np.zeros(count, np.int64), np.zeros(count, np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(1)
    visited = np.zeros((count, len(centroids)), bool)
    visited[:, 0] = True
    walking = np.arange(count)
    while len(walking):
        met = neighbours[here[walking], step[walking]]
        near = between[here[walking], met] <= 4 * distance[walking]     # squares: at most twice as far
        walking, met = walking[near], met[near]
        step[walking] += 1
        new = ~visited[walking, met]
        asking, met = walking[new], met[new]
        visited[asking, met] = True
        found = ((vectors[asking] - centroids[met]) ** 2).sum(1)
        better = (found < distance[asking]) | (found == distance[asking]) & (met < here[asking])
        jumping = asking[better]
        here[jumping], distance[jumping], step[jumping] = met[better], found[better], 0
        walking = walking[step[walking] < len(centroids)]
    return here, distance


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def first_centroids(vectors: DataFrame, clusters: int, seed: int = 1) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; rows without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.vector for r in vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the mean of each one's vectors, rounded down. Those without vectors stay."""
    def sums(batches):
        total, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            matrix = _matrix(batch)
            cluster, _ = nearest(matrix, centroids)
            np.add.at(total, cluster, matrix)
            members += np.bincount(cluster, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(centroids))), pa.array(members), pa.array(list(total), pa.list_(pa.int64()))],
            names=["cluster", "members", "total"])

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, members long, total array<long>")
    means = (parts.select("cluster", "members", F.posexplode("total").alias("place", "value"))
             .groupBy("cluster", "place").agg(F.sum("value").alias("value"), F.sum("members").alias("members"))
             .where("members > 0").collect())
    result = centroids.copy()
    for row in means:
        result[row.cluster, row.place] = row.value // row.members
    return result


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) for every row of ``vectors``."""
    def rows(batches):
        for batch in batches:
            cluster, distance = nearest(_matrix(batch), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(rows, f"vec_id {kind}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = DIMENSIONS,
                    scale: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors`` (vec_id, embedding), and their centroids.

    The first is a table (vec_id, cluster, distance) with a row per usable
    vector; repeated rows all count. Fewer vectors than ``clusters`` give as many
    clusters as there are vectors, and an empty table gives none.
    """
    whole = whole_vectors(vectors, dimensions, scale)
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return whole.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), centroids
    for _ in range(rounds):
        centroids = moved(whole, centroids)
    return assigned(whole, centroids), centroids


def run_cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the whole ``embeddings`` table with the spread of each cluster and of all."""
    members, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    members = durable(members)
    spread = {r.cluster: r.spread for r in members.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    # One row per cluster.
    known = spark.createDataFrame(
        [(i, spread.get(i, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
