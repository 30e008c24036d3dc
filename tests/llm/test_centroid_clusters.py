"""Exact clustering of small made-up vectors against a plain k-means on Python integers."""

import hashlib
import math
import random

import numpy as np

from headline_engine.llm.centroid_clusters import cluster_vectors, encode, nearest

SHAPE = "vec_id long, embedding array<double>, label int, cluster string"


def plain_clusters(rows, size, clusters, rounds):
    kept = {
        i: [math.floor(64 * x) for x in v]
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    }
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]

    def assign():
        found = {}
        for i, v in kept.items():
            apart = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found[i] = apart.index(min(apart)), min(apart)
        return found

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [kept[i] for i, (c, _) in found.items() if c == n]
            if own:
                centroids[n] = [sum(part) // len(own) for part in zip(*own)]
    found = assign()
    total = sum(d for _, d in found.values())
    return {
        (i, c, d, sum(e for b, e in found.values() if b == c), total,
         hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for i, (c, d) in found.items()
    }


def made_up_vectors(size, count, seed):
    draw = random.Random(seed)
    rows = [(n, [draw.gauss(n % 5 / 9, 0.1) for _ in range(size)]) for n in range(count)]
    rows += [(1000 + n, list(v)) for n, v in rows[:20]]
    odd = [None, [], [0.0] * size, [0.5] * (size - 1), [0.5] * (size + 1), [None] + [0.1] * (size - 1)]
    odd += [[math.nan] + [0.1] * (size - 1), [0.1] * (size - 1) + [math.inf], [-1e5] * size, [1e-300] * size]
    return rows + [(2000 + n, v) for n, v in enumerate(odd)]


def test_clusters_equal_a_plain_k_means(spark):
    for size, count in ((64, 150), (5, 300), (2, 3)):
        rows = made_up_vectors(size, count, size)
        frame = spark.createDataFrame([(i, v, 1, "clash") for i, v in rows], SHAPE).repartition(3)
        got = cluster_vectors(frame, size=size)
        assert {tuple(r) for r in got.collect()} == plain_clusters(rows, size, 16, 3)


def test_without_usable_vectors_there_are_no_rows(spark):
    rows = [(1, None, 1, "clash"), (2, [math.nan] * 64, 1, "clash"), (None, [0.0] * 64, 1, "clash")]
    for some in ([], rows):
        got = cluster_vectors(spark.createDataFrame(some, SHAPE))
        assert got.columns[:3] == ["vec_id", "cluster", "distance"] and got.count() == 0


def test_dictionaries_give_the_vectors_back():
    vectors = np.random.default_rng(3).integers(-40, 40, (500, 7))
    vectors[0] = (1 << 27) - 1
    vectors[1] = -(1 << 27)
    pairs, codes = encode(vectors)
    assert (np.concatenate([p[c] for p, c in zip(pairs, codes)], axis=1)[:, :7] == vectors).all()
    cluster, distance = nearest(pairs, codes, vectors[:2])
    assert cluster[:2].tolist() == [0, 1] and distance[:2].tolist() == [0, 0]
