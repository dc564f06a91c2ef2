"""Queries without reference SQL, checked by their stated properties on the small tables."""

import os

import numpy as np
import pandas as pd
from quarry.plans import baskets, ratings, votes


def test_heavy_hitters_and_sampled_pairs(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    counts = {r["item"]: r["n"] for r in baskets.basket_item_counts(spark, root).collect()}
    total = sum(counts.values())
    got = {r["item"]: r["n"] for r in baskets.approx_item_heavy_hitters(spark, root).collect()}
    assert {i for i, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[i] >= 0.009 * total and abs(n - counts[i]) <= 0.001 * total for i, n in got.items())
    exact = {(r["item_a"], r["item_b"]): r["support"] for r in baskets.basket_pair_supports(spark, root).collect()}
    b = baskets.basket_parse(spark, root).count()
    pairs = {(r["item_a"], r["item_b"]): r["support"] for r in baskets.sampled_frequent_pairs(spark, root).collect()}
    assert {p for p, s in exact.items() if s >= 1.1 * 0.01 * b} <= set(pairs)
    assert all(exact[p] >= 0.9 * 0.01 * b and abs(s - exact[p]) <= 0.1 * exact[p] for p, s in pairs.items())


def test_hits_top_scores_are_one(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    scores = votes.hits_hubs_authorities(spark, root).groupBy("role").max("score").collect()
    assert all(abs(r[1] - 1.0) < 1e-12 for r in scores)


def test_holdout_beats_mean_baseline(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    h = ratings.rating_holdout_predictions(spark, root).toPandas()
    raw = pd.read_parquet(os.path.join(root, "ratings.parquet"))
    train = raw[raw.user_id.notna() & raw.rating.notna() & raw.rated_at.notna() & (raw.rating != -1)
                & (raw.rated_at < pd.Timestamp("2025-01-01", tz="UTC"))]
    rmse = np.sqrt(((h.rating - h.prediction) ** 2).mean())
    base = np.sqrt(((h.rating - train.rating.mean()) ** 2).mean())
    assert len(h) > 0 and rmse <= 0.95 * base


def test_rank_validation_learns_from_earlier_ratings_only(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    found = {(r["rank"], r["iteration"]): (r["train_rmse"], r["test_rmse"]) for r in ratings.uv_rank_validation(spark, root).collect()}
    assert len(found) == 20
    rows = spark.read.parquet(f"{root}/ratings.parquet").toPandas().dropna(subset=["user_id", "rating", "rated_at"])
    early = rows.rated_at < "2025-01-01"
    cells = rows[early].sort_values("line_id").drop_duplicates(["user_id", "movie_id"], keep="last")
    cells = cells[cells.rating != -1]
    test = rows[~early & (rows.rating != -1) & rows.user_id.isin(cells.user_id) & rows.movie_id.isin(cells.movie_id)]
    u, v = dict.fromkeys(cells.user_id, 1.0), dict.fromkeys(cells.movie_id, 1.0)
    for step in range(1, 6):
        for side, other, key, by in ((u, v, "user_id", "movie_id"), (v, u, "movie_id", "user_id")):
            for i, part in cells.groupby(key):
                w = part[by].map(other)
                side[i] = (w * part.rating).sum() / (w * w).sum() if (w * w).sum() else side[i]
        errors = [np.sqrt(((t.rating - t.user_id.map(u) * t.movie_id.map(v)) ** 2).mean()) for t in (cells, test)]
        assert np.allclose(found[1, step], errors, rtol=1e-9)
