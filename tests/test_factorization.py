"""UV decomposition and filled ALS on a worked 3 x 3 example."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators import ridge
from quarry.operators.fixed import SENT_BYTES, Fixed, blocks, fixed, join_blocks, join_for_sums
from quarry.session import bucketed

CELLS = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 1.0), (3, 20, 2.0), (3, 30, 5.0)]


def _cells(spark):
    return spark.createDataFrame(CELLS, "user_id long, movie_id long, rating double")


def _vectors(df, rank):
    return {r["id"]: [r[f"f{k}"] for k in range(rank)] for r in df.collect()}


def test_full_rank_als_with_declared_shape_matches_dense_solve(spark):
    rng = np.random.default_rng(9)
    # Movie 7 holds a third of all cells.
    pairs = {(int(u), 7 if rng.random() < 0.33 else int(m)) for u, m in rng.integers(1, 60, (700, 2))}
    cells = [(u, m, float(rng.integers(1, 11)) / 2) for u, m in pairs]
    users, movies = sorted({c[0] for c in cells}), sorted({c[1] for c in cells})
    r = np.full((2 * len(users), 2 * len(movies)), -1.0)
    for u, m, x in cells:
        r[users.index(u), movies.index(m)] = x
    rank, reg = 60, 0.01
    v = np.ones((r.shape[1], rank))
    v[: len(movies)] = [[m % 1009 * k % 1009 / 1009 for k in range(1, rank + 1)] for m in movies]
    errs = []
    for _ in range(3):
        u = np.linalg.solve(v.T @ v + reg * r.shape[1] * np.eye(rank), v.T @ r.T).T
        v = np.linalg.solve(u.T @ u + reg * r.shape[0] * np.eye(rank), u.T @ r).T
        errs.append(np.sqrt(((r - u @ v.T) ** 2).mean()))
    df = spark.createDataFrame(cells, "user_id long, movie_id long, rating double")
    _, found, history = ridge.als_full_rank(df, ridge.modular_start(rank), rank, 3, reg, shape=r.shape)
    assert np.allclose([e for _, e in history], errs, rtol=1e-9)
    got = {row["id"]: row["features"] for row in found.collect()}
    assert np.allclose([got[m] for m in [*movies, None]], v[: len(movies) + 1], atol=1e-9)


def test_sums_stay_in_place_where_the_other_factors_are_small(spark):
    cells = spark.range(800).selectExpr("id % 100 as user_id", "id div 100 as movie_id", "1.0D as rating")
    by_user, by_movie = (Fixed(bucketed(cells, key), key, None) for key in ("user_id", "movie_id"))
    movies = spark.range(8).selectExpr("id as movie_id", "id as w")
    sums = {}
    for size in (64, SENT_BYTES + 1):
        found = join_for_sums(by_user, by_movie, movies, size).groupBy("user_id").sum("w")
        moved = "hashpartitioning(user_id" in found._jdf.queryExecution().executedPlan().toString()
        assert moved == (size > SENT_BYTES)
        sums[size] = sorted(map(tuple, found.collect()))
    assert sums[64] == sums[SENT_BYTES + 1] == [(u, 28) for u in range(100)]


@pytest.mark.parametrize("popular", [0, 300])
def test_cells_move_where_their_sums_would_take_more_space(spark, popular):
    # Each user has a few cells, and user 0 may have many.
    pairs = {(u, (u * 7 + k * 13) % 90) for u in range(200) for k in range(4)} | {(0, m) for m in range(popular)}
    cells = spark.createDataFrame([(u, m, float((u + m) % 5)) for u, m in sorted(pairs)], "user_id long, movie_id long, rating double")
    by_user, by_movie = fixed(cells, "user_id", "movie_id"), fixed(cells, "movie_id", "user_id")
    factors = cells.select("movie_id").distinct().withColumn("w", F.col("movie_id") * 0.5)
    joined = join_for_sums(by_user, by_movie, factors, SENT_BYTES + 1, width=4.0).withColumn("place", F.spark_partition_id())
    places = joined.groupBy("user_id").agg(F.count_distinct("place").alias("n"), F.sum("w").alias("w")).collect()
    assert {r["user_id"]: r["w"] for r in places} == {u: sum(m * 0.5 for v, m in pairs if v == u) for u in range(200)}
    assert all(r["n"] == 1 for r in places if r["user_id"])


def test_factors_move_once_to_each_block_and_cells_stay(spark):
    # User 0 has as many cells as all others together.
    pairs = {(u, (u * 7 + k * 13) % 90) for u in range(1, 200) for k in range(5)} | {(0, m) for m in range(1000)}
    cells = spark.createDataFrame([(u, m, 1.0) for u, m in sorted(pairs)], "user_id long, movie_id long, rating double")
    by_user = blocks(cells, "user_id", "movie_id")
    factors = cells.select("movie_id").distinct().withColumn("w", F.col("movie_id") * 0.5)
    joined = join_blocks(by_user, factors, SENT_BYTES + 1)
    plan = joined.hint("merge")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(_block") == plan.count("REPARTITION_BY_NUM") == 1
    places = joined.groupBy("user_id").agg(F.count_distinct("_block").alias("n"), F.sum("w").alias("w")).collect()
    assert {r["user_id"]: r["w"] for r in places} == {u: sum(m * 0.5 for v, m in pairs if v == u) for u in range(200)}
    assert all((r["n"] > 1) == (r["user_id"] == 0) for r in places)
    assert by_user.wanted.rows.count() == by_user.rows.select("movie_id", "_block").distinct().count()
