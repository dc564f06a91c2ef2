"""Bounded-error summaries keep their stated guarantees."""

import random

from pyspark.sql import functions as F

from quarry.operators import sketches


def test_heavy_hitters_bounds(spark):
    rng = random.Random(2)
    rows = []
    for b in range(3000):
        rows.append((b, [rng.choice([1, 1, 1, 2, 2, 3]) if rng.random() < 0.3 else rng.randint(4, 3000) for _ in range(5)]))
    df = spark.createDataFrame(rows, "basket_id long, items array<long>").repartition(6)
    got = {r["item"]: r["n"] for r in sketches.heavy_hitters(df, 0.01, 0.001).collect()}
    counts = {}
    for _, items in rows:
        for i in items:
            counts[i] = counts.get(i, 0) + 1
    total = sum(counts.values())
    for item, c in counts.items():
        if c >= 0.01 * total:
            assert item in got
        if c < 0.009 * total:
            assert item not in got
    for item, n in got.items():
        assert abs(n - counts[item]) <= 0.001 * total


def test_sampled_pairs_are_exact_supports(spark):
    rows = [(i, [1, 2] if i % 3 else [2, 3]) for i in range(300)]
    df = spark.createDataFrame(rows, "basket_id long, items array<long>")
    got = {(r["item_a"], r["item_b"]): r["support"] for r in sketches.sampled_frequent_pairs(df, 0.1).collect()}
    assert got == {(1, 2): 200.0, (2, 3): 100.0}


def test_approx_median_and_distinct(spark):
    rows = [(1, u, float(u % 5)) for u in range(101)] + [(2, 7, 3.0)] * 4
    df = spark.createDataFrame(rows, "movie_id long, user_id long, rating double")
    med = {r["movie_id"]: (r["n"], r["median"]) for r in sketches.approx_median(df, "movie_id", "rating").collect()}
    assert med == {1: (101, 2.0), 2: (4, 3.0)}
    d = {r["movie_id"]: r["raters"] for r in sketches.approx_distinct(df, "movie_id", "user_id", out="raters").collect()}
    assert abs(d[1] - 101) <= 0.05 * 101 and d[2] == 1.0
    assert df.select(F.lit(1)).count() == 105
