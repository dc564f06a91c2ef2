"""Rating jobs: loading, the cell table, summaries, ALS and UV factorization.

Input ``ratings(line_id, user_id, movie_id, rating, rated_at)`` and the
catalog ``movies(movie_id, title, genres)``.  A cell ``(user, movie)`` takes
the rating of its row with the largest ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import factorization as fz
from quarry.operators import ridge, sketches
from quarry.operators.fixed import blocks
from quarry.operators.indexing import dense_index
from quarry.operators.shared import also_liked
from quarry.session import claim_output, cut_lineage, path_exists
from quarry.sources import sinks
from quarry.sources.ratings import latest_cells, read_ratings
from quarry.sources.tables import as_frame, read_table

TABLE = "ratings"
CATALOG = "movies"
ALS_RANK = 60
ALS_ROUNDS = 10
ALS_REG = 0.01
FILL = -1.0
UV_RANK = 5
UV_ROUNDS = 5
TOP_N = 10


def _usable(spark: SparkSession, root: str) -> DataFrame:
    return read_ratings(read_table(spark, root, TABLE)).rows


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return latest_cells(_usable(spark, root))


def _uv_cells(spark: SparkSession, root: str) -> DataFrame:
    return _cells(spark, root).where(F.col("rating") != F.lit(FILL))


def ratings_load(spark: SparkSession, root: str) -> DataFrame:
    """Usable rating rows with their line order."""
    return _usable(spark, root)


def rating_item_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based index of the rated movies in ascending id order."""
    return dense_index(_usable(spark, root), "movie_id", "idx")


def rating_latest_cells(spark: SparkSession, root: str) -> DataFrame:
    """One rating per user and movie, the latest line winning."""
    return _cells(spark, root)


def rating_matrix_shape(spark: SparkSession, root: str) -> DataFrame:
    """Users, movies, filled cells and density of the rating matrix."""
    cells = _cells(spark, root)
    return cells.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
        F.count(F.lit(1)).alias("cells"),
    ).select(
        "users", "movies", "cells",
        (F.col("cells").cast("double") / (F.col("users").cast("double") * F.col("movies").cast("double"))).alias(
            "density"
        ),
    )


def rating_unknown_movies(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows whose movie is missing from the catalog."""
    ratings = read_table(spark, root, TABLE)
    movies = read_table(spark, root, CATALOG).select("movie_id")
    return ratings.join(movies, "movie_id", "left_anti").select("line_id", "user_id", "movie_id", "rating")


def movie_average_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Raters and mean latest rating per movie, with its catalog title."""
    cells = _uv_cells(spark, root)
    per_movie = cells.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))
    titles = read_table(spark, root, CATALOG).select("movie_id", "title")
    return per_movie.join(titles, "movie_id", "left").select("movie_id", "title", "n", "mean")


def movie_also_liked(spark: SparkSession, root: str) -> DataFrame:
    """People who liked this also liked: ten movies for each, from latest ratings of 4 and more."""
    likes = cut_lineage(_cells(spark, root).where("rating >= 4").select("user_id", "movie_id"))
    titles = read_table(spark, root, CATALOG).select(F.col("movie_id").alias("related_id"), "title")
    related = also_liked(likes, TOP_N, least=5)
    return related.join(titles, "related_id", "left").select(
        "movie_id", "rank", "related_id", "title", "common", "similarity"
    )


def approx_distinct_raters_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct raters per movie."""
    rows = read_table(spark, root, TABLE).where(F.col("user_id").isNotNull())
    return sketches.approx_distinct(rows, "movie_id", "user_id", out="raters")


def approx_movie_rating_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact row count and approximate median rating per movie."""
    return sketches.approx_median(_usable(spark, root), "movie_id", "rating")


def als_first_user_step(spark: SparkSession, root: str) -> DataFrame:
    """User factors after the first ridge half-step from all-ones movie factors."""
    cells = cut_lineage(_cells(spark, root))
    movies = cells.select(F.col("movie_id").alias("id")).distinct().select("id", F.lit(1.0).alias("x"))
    n = movies.count()
    users = fz.collapsed_ridge_step(cells, movies, "user", ALS_RANK, ALS_REG, FILL, n, (float(n), float(n)))
    return fz.expand_equal(users, ALS_RANK, key="user_id")


def _als(spark: SparkSession, root: str):
    return fz.als_filled(_cells(spark, root), ALS_RANK, ALS_ROUNDS, ALS_REG, FILL)


def als_rating_factorization(spark: SparkSession, root: str) -> DataFrame:
    """RMSE over all cells after each of ten filled-matrix ALS rounds."""
    _, _, history = _als(spark, root)
    return fz.history_frame(spark, history)


def _factor_tables(users: DataFrame, movies: DataFrame, expand) -> DataFrame:
    return expand(users).select(F.lit("user").alias("side"), "id", "features").unionByName(
        expand(movies).select(F.lit("movie").alias("side"), "id", "features")
    )


def als_factor_tables(spark: SparkSession, root: str) -> DataFrame:
    """User and movie factors after the full ALS run."""
    users, movies, _ = _als(spark, root)
    return _factor_tables(users, movies, lambda f: fz.expand_equal(f, ALS_RANK))


def uv_first_user_sweep(spark: SparkSession, root: str) -> DataFrame:
    """User factors after one coordinate sweep from all-ones factors."""
    cells = cut_lineage(_uv_cells(spark, root))
    users = fz.ones(cells.select(F.col("user_id").alias("id")).distinct(), UV_RANK)
    movies = fz.ones(cells.select(F.col("movie_id").alias("id")).distinct(), UV_RANK)
    swept = fz.coordinate_step(cells, users, movies, "user", UV_RANK)
    return fz.as_array(swept, "user_id", UV_RANK)


def _uv(spark: SparkSession, root: str):
    return fz.uv_decompose(_uv_cells(spark, root), UV_RANK, UV_ROUNDS)


def uv_rating_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """RMSE over observed cells after each of five UV rounds."""
    _, _, history = _uv(spark, root)
    return fz.history_frame(spark, history)


def uv_factor_tables(spark: SparkSession, root: str) -> DataFrame:
    """User and movie factors after the full UV run."""
    users, movies, _ = _uv(spark, root)
    return _factor_tables(users, movies, lambda f: fz.as_array(f, "id", UV_RANK))


def uv_observed_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Observed rating and UV reconstruction for every cell."""
    cells = cut_lineage(_uv_cells(spark, root))
    users, movies, _ = fz.uv_decompose(cells, UV_RANK, UV_ROUNDS)
    return fz.predict(cells.select("user_id", "movie_id", "rating"), users, movies, UV_RANK)


def _round_dir(output_dir: str, r: int) -> str:
    return f"{output_dir}/rounds/round={r:04d}"


def _resumable_factorization(spark, output_dir, iterations, run, write_tables):
    """Run ``run(start, on_round)`` with per-round state kept under ``output_dir``."""
    start = None
    for r in range(iterations, 0, -1):
        d = _round_dir(output_dir, r)
        if path_exists(spark, f"{d}/done/_SUCCESS"):
            rmses = [row["rmse"] for row in spark.read.parquet(f"{d}/done").orderBy("iteration").collect()]
            start = (r, spark.read.parquet(f"{d}/users"), spark.read.parquet(f"{d}/movies"), rmses)
            break

    def persist(r, users, movies, err):
        d = _round_dir(output_dir, r)
        users.write.mode("overwrite").parquet(f"{d}/users")
        movies.write.mode("overwrite").parquet(f"{d}/movies")
        history_so_far.append((r, err))
        fz.history_frame(spark, history_so_far).coalesce(1).write.mode("overwrite").parquet(f"{d}/done")
        return spark.read.parquet(f"{d}/users"), spark.read.parquet(f"{d}/movies")

    history_so_far: list[tuple[int, float]] = list(enumerate(start[3], start=1)) if start else []
    users, movies, history = run(start, persist)
    hist = fz.history_frame(spark, history)
    sinks.write_rmse_history(hist, f"{output_dir}/rmse")
    write_tables(users, movies)
    return hist


def run_als(
    spark: SparkSession,
    table,
    output_dir: str,
    rank: int = ALS_RANK,
    iterations: int = ALS_ROUNDS,
    reg: float = ALS_REG,
    fill: float = FILL,
    init: str | Column = "ones",
    shape: tuple[int, int] | None = None,
) -> DataFrame:
    """Job: filled-matrix ALS, writing factor tables and the RMSE per round.

    Outputs: ``<output_dir>/users`` and ``<output_dir>/movies`` as Parquet
    ``(id, features)``, ``<output_dir>/rmse`` as text with 4 decimals, and
    ``<output_dir>/quarantine`` with unusable rows.  ``init='ones'`` is the
    classic all-ones start, in which all factors of a row stay equal; ``'hashed'``, ``'modular'`` or
    an array column over a movie's ``id`` start with uneven factors and fit the full rank.
    ``shape = (users, movies)`` declares a larger matrix whose extra rows and columns hold only the
    fill value.  A job that is started again goes on after its last finished round; it refuses an
    output folder with rounds of another input, shape, start or other parameters.
    """
    parsed = read_ratings(as_frame(spark, table))
    parsed.rejected.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    cells = latest_cells(parsed.rows)
    starts = {"ones": None, "hashed": fz.hashed_start(rank), "modular": ridge.modular_start(rank)}
    if isinstance(init, str) and init not in starts:
        raise ValueError(f"init must be a column or one of {sorted(starts)}")
    begin = starts[init] if isinstance(init, str) else init
    if begin is not None:
        settings = {"job": "als", "rank": rank, "reg": reg, "fill": fill, "shape": shape}
        # A column is told apart by the factors it gives.
        given = cells.select(F.col("movie_id").alias("id")).distinct().select("id", begin.alias("start"))
        claim_output(spark, f"{output_dir}/start", {}, given)
        claim_output(spark, output_dir, {**settings, "start": "full rank"}, cells)

        def write_rows(users, movies):
            for name, factors in (("users", users), ("movies", movies)):
                factors.where("id is not null").select("id", "features").write.mode("overwrite").parquet(f"{output_dir}/{name}")

        return _resumable_factorization(
            spark, output_dir, iterations,
            lambda done, on_round: ridge.als_full_rank(cells, begin, rank, iterations, reg, fill, shape, done, on_round),
            write_rows,
        )

    settings = {"job": "als", "rank": rank, "reg": reg, "fill": fill, "shape": shape}
    claim_output(spark, output_dir, settings, cells)

    def write_tables(users, movies):
        fz.expand_equal(users, rank).write.mode("overwrite").parquet(f"{output_dir}/users")
        fz.expand_equal(movies, rank).write.mode("overwrite").parquet(f"{output_dir}/movies")

    return _resumable_factorization(
        spark, output_dir, iterations,
        lambda start, on_round: fz.als_filled(
            cells, rank, iterations, reg, fill, start=start, on_round=on_round, shape=shape
        ),
        write_tables,
    )


def run_uv(spark: SparkSession, table, output_dir: str, rank: int = UV_RANK, iterations: int = UV_ROUNDS) -> DataFrame:
    """Job: UV decomposition, resumable, writing factor tables and the RMSE per round."""
    parsed = read_ratings(as_frame(spark, table))
    parsed.rejected.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    cells = latest_cells(parsed.rows).where(F.col("rating") != F.lit(FILL))
    claim_output(spark, output_dir, {"job": "uv", "rank": rank}, cells)

    def write_tables(users, movies):
        fz.as_array(users, "id", rank).write.mode("overwrite").parquet(f"{output_dir}/users")
        fz.as_array(movies, "id", rank).write.mode("overwrite").parquet(f"{output_dir}/movies")

    return _resumable_factorization(
        spark, output_dir, iterations,
        lambda start, on_round: fz.uv_decompose(cells, rank, iterations, start=start, on_round=on_round),
        write_tables,
    )


# --- Reference SQL (DuckDB, over views named ratings and movies) ------------

_CELLS_CTE = """
WITH usable AS (
  SELECT line_id, user_id, movie_id, rating FROM ratings
  WHERE user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
), cells AS (
  SELECT user_id, movie_id, arg_max(rating, line_id) AS rating, max(line_id) AS line_id
  FROM usable GROUP BY user_id, movie_id
)"""

RATINGS_LOAD_SQL = _CELLS_CTE + "\nSELECT line_id, user_id, movie_id, rating FROM usable"
RATING_ITEM_INDEX_SQL = (
    _CELLS_CTE
    + "\nSELECT movie_id, (dense_rank() OVER (ORDER BY movie_id) - 1)::BIGINT AS idx FROM (SELECT DISTINCT movie_id FROM usable)"
)
RATING_LATEST_CELLS_SQL = _CELLS_CTE + "\nSELECT user_id, movie_id, rating, line_id FROM cells"
RATING_MATRIX_SHAPE_SQL = (
    _CELLS_CTE
    + """
SELECT count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT movie_id)::BIGINT AS movies, count(*)::BIGINT AS cells,
       count(*)::DOUBLE / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT movie_id)::DOUBLE) AS density
FROM cells"""
)
RATING_UNKNOWN_MOVIES_SQL = """
SELECT line_id, user_id, movie_id, rating FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)"""
MOVIE_AVERAGE_RATINGS_SQL = (
    _CELLS_CTE
    + """
SELECT c.movie_id, m.title, count(*)::BIGINT AS n, avg(c.rating) AS mean
FROM cells c LEFT JOIN movies m USING (movie_id) WHERE c.rating <> -1 GROUP BY c.movie_id, m.title"""
)


def _als_sql(rounds: int, rank: int = ALS_RANK, reg: float = ALS_REG, fill: float = FILL) -> str:
    """Unrolled collapsed ALS: one scalar per row, as exact arithmetic gives from all ones."""
    ctes = [
        "dims AS (SELECT count(DISTINCT user_id)::DOUBLE AS m, count(DISTINCT movie_id)::DOUBLE AS n FROM cells)",
        "y0 AS (SELECT DISTINCT movie_id AS id, 1.0::DOUBLE AS x FROM cells)",
    ]
    for r in range(1, rounds + 1):
        ctes.append(
            f"ys{r - 1} AS (SELECT sum(x) AS s1, sum(x * x) AS s2 FROM y{r - 1})"
        )
        ctes.append(
            f"x{r} AS (SELECT c.user_id AS id, (sum(y.x * (c.rating - ({fill}))) + ({fill}) * ys.s1) "
            f"/ ({rank} * ys.s2 + {reg} * dims.n) AS x FROM cells c JOIN y{r - 1} y ON y.id = c.movie_id, ys{r - 1} ys, dims "
            f"GROUP BY c.user_id, ys.s1, ys.s2, dims.n)"
        )
        ctes.append(f"xs{r} AS (SELECT sum(x) AS s1, sum(x * x) AS s2 FROM x{r})")
        ctes.append(
            f"y{r} AS (SELECT c.movie_id AS id, (sum(u.x * (c.rating - ({fill}))) + ({fill}) * xs.s1) "
            f"/ ({rank} * xs.s2 + {reg} * dims.m) AS x FROM cells c JOIN x{r} u ON u.id = c.user_id, xs{r} xs, dims "
            f"GROUP BY c.movie_id, xs.s1, xs.s2, dims.m)"
        )
        ctes.append(f"yss{r} AS (SELECT sum(x) AS s1, sum(x * x) AS s2 FROM y{r})")
        ctes.append(
            f"e{r} AS (SELECT {r}::BIGINT AS iteration, sqrt((sum(power(c.rating - {rank} * u.x * v.x, 2) - power(({fill}) - {rank} * u.x * v.x, 2)) "
            f"+ ({fill}) * ({fill}) * dims.m * dims.n - 2 * ({fill}) * {rank} * xs.s1 * yss.s1 + {rank} * {rank} * xs.s2 * yss.s2) / (dims.m * dims.n)) AS rmse "
            f"FROM cells c JOIN x{r} u ON u.id = c.user_id JOIN y{r} v ON v.id = c.movie_id, xs{r} xs, yss{r} yss, dims "
            f"GROUP BY xs.s1, xs.s2, yss.s1, yss.s2, dims.m, dims.n)"
        )
    return _CELLS_CTE + ",\n" + ",\n".join(ctes)


ALS_FIRST_USER_STEP_SQL = _als_sql(1) + f"\nSELECT id AS user_id, list_transform(range({ALS_RANK}), lambda i: x) AS features FROM x1"
ALS_RATING_FACTORIZATION_SQL = _als_sql(ALS_ROUNDS) + "\n" + "\nUNION ALL ".join(
    f"SELECT iteration, rmse FROM e{r}" for r in range(1, ALS_ROUNDS + 1)
)
ALS_FACTOR_TABLES_SQL = (
    _als_sql(ALS_ROUNDS)
    + f"""
SELECT 'user' AS side, id, list_transform(range({ALS_RANK}), lambda i: x) AS features FROM x{ALS_ROUNDS}
UNION ALL SELECT 'movie', id, list_transform(range({ALS_RANK}), lambda i: x) FROM y{ALS_ROUNDS}"""
)


def _uv_sweep_sql(name: str, cur: str, fixed: str, key: str, other: str, rank: int) -> list[str]:
    """CTEs for one Gauss-Seidel sweep of side ``key`` against the fixed side."""
    sums = []
    for k in range(rank):
        for m in range(k, rank):
            sums.append(f"sum(w.f{k} * w.f{m}) AS g{k}_{m}")
        sums.append(f"sum(c.rating * w.f{k}) AS b{k}")
    ctes = [
        f"{name}_g AS (SELECT c.{key} AS id, {', '.join(sums)} FROM uv_cells c JOIN {fixed} w ON w.id = c.{other} GROUP BY c.{key})"
    ]
    prev = f"(SELECT g.*, {', '.join(f'x.f{k} AS x{k}' for k in range(rank))} FROM {name}_g g JOIN {cur} x USING (id))"
    for k in range(rank):
        def g(a, b):
            return f"g{min(a, b)}_{max(a, b)}"
        rest = " + ".join(f"{g(k, m)} * x{m}" for m in range(rank) if m != k) or "0"
        ctes.append(
            f"{name}_s{k} AS (SELECT * REPLACE (CASE WHEN {g(k, k)} <> 0 THEN (b{k} - ({rest})) / {g(k, k)} ELSE x{k} END AS x{k}) FROM {prev})"
        )
        prev = f"{name}_s{k}"
    ctes.append(f"{name} AS (SELECT id, {', '.join(f'x{k} AS f{k}' for k in range(rank))} FROM {prev})")
    return ctes


def _uv_sql(rounds: int, rank: int = UV_RANK) -> str:
    ones = ", ".join(f"1.0::DOUBLE AS f{k}" for k in range(rank))
    dot = " + ".join(f"u.f{k} * v.f{k}" for k in range(rank))
    ctes = [
        "uv_cells AS (SELECT user_id, movie_id, rating FROM cells WHERE rating <> -1)",
        f"u0 AS (SELECT DISTINCT user_id AS id, {ones} FROM uv_cells)",
        f"v0 AS (SELECT DISTINCT movie_id AS id, {ones} FROM uv_cells)",
    ]
    for r in range(1, rounds + 1):
        ctes += _uv_sweep_sql(f"u{r}", f"u{r - 1}", f"v{r - 1}", "user_id", "movie_id", rank)
        ctes += _uv_sweep_sql(f"v{r}", f"v{r - 1}", f"u{r}", "movie_id", "user_id", rank)
        ctes.append(
            f"e{r} AS (SELECT {r}::BIGINT AS iteration, sqrt(avg(power(c.rating - ({dot}), 2))) AS rmse "
            f"FROM uv_cells c JOIN u{r} u ON u.id = c.user_id JOIN v{r} v ON v.id = c.movie_id)"
        )
    return _CELLS_CTE + ",\n" + ",\n".join(ctes)


def _uv_features(t: str, rank: int = UV_RANK) -> str:
    return "[" + ", ".join(f"{t}.f{k}" for k in range(rank)) + "]"


UV_FIRST_USER_SWEEP_SQL = _uv_sql(1) + f"\nSELECT id AS user_id, {_uv_features('u1')} AS features FROM u1"
UV_RATING_DECOMPOSITION_SQL = _uv_sql(UV_ROUNDS) + "\n" + "\nUNION ALL ".join(
    f"SELECT iteration, rmse FROM e{r}" for r in range(1, UV_ROUNDS + 1)
)
UV_FACTOR_TABLES_SQL = (
    _uv_sql(UV_ROUNDS)
    + f"""
SELECT 'user' AS side, id, {_uv_features('a')} AS features FROM u{UV_ROUNDS} a
UNION ALL SELECT 'movie', id, {_uv_features('b')} FROM v{UV_ROUNDS} b"""
)
UV_OBSERVED_PREDICTIONS_SQL = (
    _uv_sql(UV_ROUNDS)
    + f"""
SELECT c.user_id, c.movie_id, c.rating, {' + '.join(f'u.f{k} * v.f{k}' for k in range(UV_RANK))} AS prediction
FROM uv_cells c JOIN u{UV_ROUNDS} u ON u.id = c.user_id JOIN v{UV_ROUNDS} v ON v.id = c.movie_id"""
)


def uv_top_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Each user's ten best unrated catalog movies by UV prediction, with titles."""
    from quarry.operators.recommend import top_unrated

    users, movies, _ = _uv(spark, root)
    catalog = read_table(spark, root, CATALOG).select("movie_id", "title")
    items = movies.join(catalog.select(F.col("movie_id").alias("id")), "id", "left_semi")
    rated = _usable(spark, root).select("user_id", "movie_id").distinct()
    top = top_unrated(users, items, rated, UV_RANK, TOP_N)
    return top.join(catalog, "movie_id").select("user_id", "rank", "movie_id", "title", "prediction")


# The train / test cut, 2025-01-01 00:00 UTC, as seconds since the epoch (independent of the session time zone).
HOLDOUT_CUT_EPOCH = 1735689600


def rating_holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for ratings from 2025 on, from a bias model learned on earlier rows.

    Training rows are usable rows (rated_at present, rating not -1) rated
    before the cut; test rows are the later usable rows whose user and
    movie both occur in training.  The model is ``mu + b_user + b_movie``
    with shrinkage, clipped to the training range.
    """
    from quarry.operators.recommend import fit_biases

    raw = read_table(spark, root, TABLE)
    usable = raw.where(
        F.col("user_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
        & F.col("rated_at").isNotNull() & (F.col("rating") != F.lit(FILL))
    )
    cut = F.timestamp_seconds(F.lit(HOLDOUT_CUT_EPOCH))
    train = cut_lineage(usable.where(F.col("rated_at") < cut).select("user_id", "movie_id", "rating"))
    test = usable.where(F.col("rated_at") >= cut).select("line_id", "user_id", "movie_id", "rating")
    test = test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    mu, bu, bi = fit_biases(train)
    lo, hi = train.agg(F.min("rating"), F.max("rating")).first()
    raw_pred = F.lit(mu) + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bi", F.lit(0.0))
    return test.join(bu, "user_id", "left").join(bi, "movie_id", "left").select(
        "line_id", "user_id", "movie_id", "rating", F.least(F.greatest(raw_pred, F.lit(lo)), F.lit(hi)).alias("prediction")
    )


VALIDATED_RANKS = (1, 2, 5, 10)


def uv_rank_validation(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the UV decomposition on known and on later ratings, for several ranks and every round.

    The model learns only from rows rated before the cut; later rows of its users and movies test it.
    """
    rows = read_table(spark, root, TABLE).where(
        F.col("user_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating") & F.col("rated_at").isNotNull()
    )
    early = F.col("rated_at") < F.timestamp_seconds(F.lit(HOLDOUT_CUT_EPOCH))
    given = F.col("rating") != F.lit(FILL)
    train = cut_lineage(latest_cells(rows.where(early)).where(given).select("user_id", "movie_id", "rating"))
    later = rows.where(~early & given).select("user_id", "movie_id", "rating")
    test = cut_lineage(
        later.join(train.select("user_id").distinct(), "user_id", "left_semi")
        .join(train.select("movie_id").distinct(), "movie_id", "left_semi")
        .select("user_id", "movie_id", "rating")
    )
    by_user, by_movie = blocks(train, "user_id", "movie_id"), blocks(train, "movie_id", "user_id")
    tested = blocks(test, "movie_id", "user_id")
    errors = []
    for rank in VALIDATED_RANKS:

        def measured(r, users, movies, train_rmse, rank=rank):
            test_rmse = fz.rmse_observed(tested, users, movies, rank)
            errors.append((rank, r, train_rmse, None if test_rmse != test_rmse else test_rmse))
            return users, movies

        fz.uv_decompose(train, rank, UV_ROUNDS, on_round=measured, dealt=(by_user, by_movie))
    return spark.createDataFrame(errors, "rank int, iteration int, train_rmse double, test_rmse double")


HASHED_RANK = 10


def als_hashed_start_factorization(spark: SparkSession, root: str) -> DataFrame:
    """RMSE per round of filled-matrix ALS from a hashed non-uniform start, rank 10.

    Same cells, fill value, regularization and update order as the all-ones
    job, but the start separates the factor columns, so every rank
    dimension is fitted and the full ``rank x rank`` ridge system is solved.
    """
    _, _, history = ridge.als_full_rank(
        _cells(spark, root), fz.hashed_start(HASHED_RANK), HASHED_RANK, ALS_ROUNDS, ALS_REG, FILL
    )
    return fz.history_frame(spark, history)


def als_declared_shape_factorization(spark: SparkSession, root: str) -> DataFrame:
    """RMSE per round of filled-matrix ALS at rank 60, from uneven factors, with room for more rows.

    The declared matrix has twice the users and movies of the data, so new ones fit in later; their
    cells hold the fill value until then.
    """
    cells = cut_lineage(_cells(spark, root).select("user_id", "movie_id", "rating"))
    users, movies = cells.agg(F.count_distinct("user_id"), F.count_distinct("movie_id")).first()
    _, _, history = ridge.als_full_rank(
        cells, ridge.modular_start(ALS_RANK), ALS_RANK, ALS_ROUNDS, ALS_REG, FILL, shape=(2 * users, 2 * movies)
    )
    return fz.history_frame(spark, history)


MOVIE_ALSO_LIKED_SQL = (
    _CELLS_CTE
    + f""",
likes AS (SELECT user_id, movie_id FROM cells WHERE rating >= 4),
sizes AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY 1),
both_liked AS (SELECT x.movie_id, y.movie_id AS related_id, count(*)::BIGINT AS common
  FROM likes x JOIN likes y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY 1, 2 HAVING count(*) >= 5),
scored AS (SELECT b.*, common::DOUBLE / (s.n + t.n - common) AS similarity FROM both_liked b
  JOIN sizes s ON s.movie_id = b.movie_id JOIN sizes t ON t.movie_id = b.related_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, related_id)::INTEGER AS rank FROM scored)
SELECT r.movie_id, rank, related_id, m.title, common, similarity
FROM ranked r LEFT JOIN movies m ON m.movie_id = r.related_id WHERE rank <= {TOP_N}"""
)
