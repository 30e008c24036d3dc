"""Exact k-means over integer vectors by dictionaries of subvectors.

Components become whole numbers, and every vector is cut into pairs of
neighbouring components.  A shard of vectors keeps each distinct pair of a place
once, in a dictionary, and its vectors as codes into those dictionaries.  A
round computes the squared distances of the dictionary entries to all centroids
and adds them up by code, so a pair that many vectors of a shard share is
compared once.  Whole numbers make every distance, sum and centroid exact, in
whatever order the shards are added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine.llm.links import written
from headline_engine.session import configure, ship_package
from headline_engine.sources.tables import read_table

SIZE = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
# Vectors that share one set of dictionaries; their codes fit in 16 bits.
SHARD = 1 << 16
# Components are below this after scaling, so that a squared distance of 64 of them fits in a long.
LARGEST = 1 << 27

_SHARDS = "ids array<long>, sizes array<int>, pairs binary, codes binary"
_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def usable(size: int = SIZE) -> Column:
    """Whether ``embedding`` has ``size`` components, each finite and small enough for exact distances."""
    # NaN counts as larger than any number.
    small = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * SCALE < LARGEST))
    return F.coalesce((F.size("embedding") == size) & small, F.lit(False))


def whole(vectors: np.ndarray) -> np.ndarray:
    """Each component x as the whole number floor(``SCALE`` * x)."""
    return np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64)


def encode(vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Dictionary-encode whole-number vectors: the distinct pairs of each place, and a code per place and vector.

    An odd last component is paired with 0.
    """
    if vectors.shape[1] % 2:
        vectors = np.pad(vectors, ((0, 0), (0, 1)))
    found, codes = [], np.empty((vectors.shape[1] // 2, len(vectors)), np.uint16)
    for place in range(len(codes)):
        first, second = vectors[:, 2 * place], vectors[:, 2 * place + 1]
        distinct, codes[place] = np.unique((first << 32) + second + LARGEST, return_inverse=True)
        found.append(np.stack([distinct >> 32, (distinct & 0xFFFFFFFF) - LARGEST], axis=1))
    return found, codes


def nearest(pairs: list[np.ndarray], codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each encoded vector's nearest centroid (the first of equally near ones) and squared distance to it."""
    centroids = np.pad(centroids, ((0, 0), (0, centroids.shape[1] % 2)))
    total = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for place, distinct in enumerate(pairs):
        apart = distinct[:, None] - centroids[None, :, 2 * place : 2 * place + 2]
        total += (apart * apart).sum(axis=2)[codes[place]]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def shard(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = np.concatenate([b.column("vec_id").to_numpy(zero_copy_only=False) for b in held])
        values = np.concatenate([b.column("embedding").flatten().to_numpy() for b in held])
        pairs, codes = encode(whole(values.reshape(len(ids), -1)))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(p) for p in pairs]], pa.list_(pa.int32())),
                pa.array([np.concatenate(pairs).astype(np.int32).tobytes()], pa.binary()),
                pa.array([codes.tobytes()], pa.binary()),
            ],
            ["ids", "sizes", "pairs", "codes"],
        )

    held, rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, SHARD):
            part = batch.slice(start, SHARD)
            if rows + part.num_rows > SHARD:
                yield shard(held)
                held, rows = [], 0
            held.append(part)
            rows += part.num_rows
    if rows:
        yield shard(held)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    for batch in batches:
        for n in range(batch.num_rows):
            ids, sizes = (batch.column(c)[n].values.to_numpy() for c in ("ids", "sizes"))
            pairs = np.frombuffer(batch.column("pairs")[n].as_buffer(), np.int32).reshape(-1, 2).astype(np.int64)
            codes = np.frombuffer(batch.column("codes")[n].as_buffer(), np.uint16).reshape(len(sizes), -1)
            yield ids, np.split(pairs, np.cumsum(sizes)[:-1]), codes


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up the vectors nearest to each centroid; component -1 holds their number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, size = centroids.shape
        sums = np.zeros((count, size + size % 2 + 1), np.int64)
        for _, pairs, codes in _decoded(batches):
            cluster, _ = nearest(pairs, codes, centroids)
            sums[:, 0] += np.bincount(cluster, minlength=count)
            for place, distinct in enumerate(pairs):
                often = np.bincount(cluster * len(distinct) + codes[place], minlength=count * len(distinct))
                sums[:, 2 * place + 1 : 2 * place + 3] += often.reshape(count, -1) @ distinct
        sums = sums[:, : size + 1]
        cluster, component = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.astype(np.int32)), pa.array(component.astype(np.int32) - 1), pa.array(sums.reshape(-1))],
            ["cluster", "component", "total"],
        )

    return add


def _assigned(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, pairs, codes in _decoded(batches):
            cluster, distance = nearest(pairs, codes, centroids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    return assign


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = 1) -> np.ndarray:
    """The vectors whose id has the smallest SHA-256 after the seed, in the order of those hashes."""
    turn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = vectors.orderBy(turn, "embedding").limit(clusters).select("embedding").collect()
    return whole(np.array([row["embedding"] for row in drawn], np.float64))


def cluster_vectors(
    vectors: DataFrame, size: int = SIZE, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1
) -> DataFrame:
    """Cluster the columns (vec_id, embedding) by exact k-means; one row per usable vector.

    Vectors of another size or without an id, and those that are null or hold
    null, non-finite or very large components (2**21 or more), are left out.  Each round assigns
    every vector to its nearest centroid (the smaller number of equally near
    ones) and moves the centroids to the rounded-down means; a centroid without
    vectors stays.  After the last round all vectors are assigned once more.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all; null beyond a long) and
    centroid_sha256, which tells whether two runs ended with the same centroid.
    A vector given twice counts twice; with fewer vectors than clusters each
    starts a cluster.  Without usable vectors there are no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kept = vectors.where(F.col("vec_id").isNotNull() & usable(size)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    centroids = first_centroids(kept, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], _RESULT)
    shards = written(kept.mapInArrow(_shards, _SHARDS), "vector-shards")
    for _ in range(rounds):
        parts = shards.mapInArrow(_sums(centroids), "cluster int, component int, total long")
        # One row per centroid and component, whatever the number of vectors.
        sums = np.zeros((len(centroids), size + 1), object)
        for row in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():
            sums[row["cluster"], row["component"] + 1] = row["total"]
        moved = [
            [total // group[0] for total in group[1:]] if group[0] else old for group, old in zip(sums, centroids.tolist())
        ]
        centroids = np.array(moved, np.int64)
    assigned = written(shards.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), "clusters")
    # One row per centroid.
    inertia = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    fitting = [None if n is None or n >= 1 << 63 else int(n) for n in (*map(inertia.get, range(len(centroids))), sum(inertia.values()))]
    about = [
        (number, own, fitting[-1], hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, (own, centroid) in enumerate(zip(fitting, centroids.tolist()))
    ]
    named = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clusters of all stored embeddings."""
    return cluster_vectors(read_table(configure(spark), tables_dir, "embeddings"))
