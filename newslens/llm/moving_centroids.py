"""Clusters of vectors around integer centroids, with distances that are updated, not computed anew.

Each vector keeps its exact dot products with all centroids in a stored table. When
centroids have moved, only the components that changed enter:

    product += vector[changed] * change[changed]

The squared distance is then |vector|² - 2 * product + |centroid|².
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.components import remove_folder
from newslens.session import fresh_work_dir
from newslens.sources.warehouse import stage

CLUSTERS = 8
ROUNDS = 10
COMPONENTS = 64
SCALE = 1024
#: Squared distances of vectors with components up to this size fit into 64 bits.
LARGEST = 1 << 27
VECTORS = "vec_id long, vector array<int>, norm long, products array<long>"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def integer_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``VECTORS`` with floor(scale * x) for each component x and no products yet.

    Only vectors (vec_id, embedding) with exactly ``components`` finite numbers
    are kept. Numbers too large for exact distances raise ValueError.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(_matrix(batch.column(1), components) * scale)
            if len(x) and np.abs(x).max() > LARGEST:
                raise ValueError(f"components over {LARGEST / scale:g} are too large for exact distances")
            x = x.astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(x.astype(np.int32)), pa.array((x * x).sum(axis=1)), pa.nulls(len(x), pa.list_(pa.int64()))],
                names=["vec_id", "vector", "norm", "products"])

    whole = F.expr(f"size(x) = {components} and forall(x, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))")
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("x")).where(whole).mapInArrow(run, VECTORS)


def first_centroids(vectors: DataFrame, n: int = CLUSTERS, seed: int = 3) -> np.ndarray:
    """The ``n`` vectors whose ``seed:vec_id`` has the smallest SHA-256, in this order; fewer if there are fewer."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = vectors.where("vec_id is not null").orderBy(order, "vector").limit(n).select("vector").collect()
    return np.array([r.vector for r in rows], dtype=np.int64)


def update_products(vectors: DataFrame, change: np.ndarray) -> DataFrame:
    """``vectors`` after centroids have moved by ``change``, a row for each centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), change.shape[1])
            products = np.zeros((len(x), len(change)), dtype=np.int64) if batch.column(3).null_count else _matrix(batch.column(3), len(change)).copy()
            for k, moved in enumerate(change):
                parts = np.flatnonzero(moved)
                products[:, k] += x[:, parts].astype(np.int64) @ moved[parts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], _lists(products)], names=batch.schema.names)

    return vectors.mapInArrow(run, VECTORS)


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smaller one on ties) and the squared distance."""
    far = (centroids * centroids).sum(axis=1) - 2 * _matrix(batch.column(3), len(centroids))
    cluster = far.argmin(axis=1)
    return cluster, far[np.arange(len(far)), cluster] + batch.column(2).to_numpy()


def mean_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; a centroid without vectors stays where it is."""
    width = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for batch in batches:
            x, (cluster, _) = _matrix(batch.column(1), width), _nearest(batch, centroids)
            for k in range(len(centroids)):
                count[k] += (cluster == k).sum()
                sums[k] += x[cluster == k].sum(axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(count)), pa.int32()), pa.array(count), _lists(sums)], names=["cluster", "n", "sums"])

    # One row for each task and centroid comes out, and one for each centroid is left.
    rows = vectors.mapInArrow(run, "cluster int, n long, sums array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width))).alias("sums")).collect()
    new = centroids.copy()
    for r in rows:
        if r.n:
            new[r.cluster] = [int(s) // r.n for s in r.sums]
    return new


def cluster_vectors(vectors: DataFrame, n_clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS,
                    scale: int = SCALE, seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for each usable vector (vec_id, embedding).

    distance is squared and exact. A round assigns every vector to its nearest
    centroid and moves centroids to the floor of their vectors' mean. Vectors
    of another length or with null or non-finite components are left out;
    repeated rows count as often as they occur, and rows without a vec_id never
    begin a cluster. Each round writes the products anew and removes those of the round before.
    """
    spark = vectors.sparkSession
    integers = integer_vectors(vectors, components, scale)
    centroids = first_centroids(integers, n_clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    folder = fresh_work_dir(spark, "centroid-products")
    table = stage(update_products(integers, centroids), f"{folder}/0")
    for k in range(1, rounds + 1):
        moved = mean_centroids(table, centroids)
        if (moved == centroids).all():
            break
        table = stage(update_products(table, moved - centroids), f"{folder}/{k}")
        remove_folder(spark, f"{folder}/{k - 1}")
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = _nearest(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = table.mapInArrow(assign, "vec_id long, cluster int, distance long")
    inertia = {r.cluster: int(r.inertia) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    known = spark.createDataFrame(
        [(k, n, sum(inertia.values()), names[k]) for k, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the ``embeddings`` table."""
    return cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
