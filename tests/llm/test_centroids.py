"""Clusters equal those of a plain k-means in whole numbers, and the bound on moves holds."""

import hashlib

import numpy as np

from quarry.llm.centroids import approach, clustered

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, k=8, rounds=10):
    kept = [
        (i, [int(np.floor(1024 * float(np.float32(v)))) for v in x])
        for i, x in rows
        if x is not None and len(x) == 64 and all(v is not None and np.isfinite(v) for v in x)
    ]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]
    centroids = [x for _, x in start]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, x in kept:
            members[nearest(x)[1]].append(x)
        centroids = [[sum(v) // len(m) for v in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *reversed(nearest(x))) for i, x in kept]
    total = sum(d for _, _, d in found)
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, sum(e for _, b, e in found if b == c), total, hashes[c]) for i, c, d in found)


def test_equals_plain_k_means(spark):
    random = np.random.default_rng(5)
    centers = random.normal(size=(6, 64))
    rows = [(i, (centers[i % 6] + random.normal(size=64) * (0.05 if i % 3 else 1.2)).tolist()) for i in range(500)]
    rows += [(i, rows[0][1]) for i in range(500, 520)]  # Copies and ties.
    rows += [(520, [0.0] * 64), (521, [-0.0001] * 64), (522, [0.5] * 63), (523, None), (524, [None] + [0.1] * 63)]
    rows += [(525, [float("nan")] + [0.1] * 63), (526, [float("inf")] + [0.1] * 63), (527, []), (3, rows[3][1])]
    table = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).selectExpr("*", "1 as cluster", "2 as x", "3 as margin")
    assert sorted(map(tuple, clustered(table).collect())) == plain(rows)


def test_few_vectors(spark):
    assert clustered(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [0.25] * 64), (2, [0.25] * 64), (3, [1.0] * 64)]
    assert sorted(map(tuple, clustered(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)).collect())) == plain(rows)


def test_no_point_comes_nearer_than_the_bound():
    random = np.random.default_rng(1)
    shorter = 0
    for _ in range(300):
        center, old, new = random.normal(size=(3, 3)) * [[3], [1], [1]]
        radius = random.uniform(0.1, 2)
        points = random.normal(size=(400, 3))
        points = center + points / np.linalg.norm(points, axis=1)[:, None] * radius * random.uniform(0, 1, (400, 1)) ** 0.2
        gains = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        bound = approach(center, radius, old, new)
        assert gains.max() <= bound + 1e-9
        shorter += bound < 0.9 * np.linalg.norm(new - old)
    assert shorter > 100
