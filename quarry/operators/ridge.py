"""Filled-matrix ALS at full rank: every empty cell of a users x movies matrix holds a fill value.

A factor table is ``(id, copies, features array<double>, seen double)``.  Rows and columns of the
declared matrix beyond the data hold only the fill value, so all of them keep equal factors: they are
one row with a null id and their number in ``copies``.

Each half-step needs two things of the fixed side.  Its Gram matrix and sums cover all cells at once;
they are added up in Arrow batches and are as small as the rank allows.  For the filled cells, the
cells are joined with the fixed factors and summed per row.  The cells are dealt into buckets once
(:mod:`quarry.operators.fixed`), so only factors and partial sums move, and no partial sums where the
fixed factors are small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.factorization import MOVIE, USER
from quarry.operators.fixed import Fixed, fixed, join_for_sums
from quarry.session import cut_lineage

FACTORS = "id long, copies long, features array<double>, seen double"


class Totals(NamedTuple):
    """Sums over all rows of a factor table, copies included."""

    rows: int
    gram: np.ndarray
    features: np.ndarray
    # How the filled cells and their predictions go together; see rmse_filled.
    seen: float


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def start_factors(ids: DataFrame, features: Column, padding: int, rank: int) -> DataFrame:
    """A factor table for the ``id`` column of ``ids``; added rows start at all ones."""
    rows = ids.select("id", F.lit(1).cast("long").alias("copies"), features.cast("array<double>").alias("features"), F.lit(0.0).alias("seen"))
    return rows.union(ids.sparkSession.createDataFrame([(None, padding, [1.0] * rank, 0.0)] if padding else [], FACTORS))


def modular_start(rank: int, modulus: int = 1009) -> Column:
    """Uneven factors from ids alone: ``((id mod m) * k mod m) / m`` for ``k`` from 1."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(rank)), lambda k: F.pmod(F.pmod("id", F.lit(modulus)) * k, F.lit(modulus)) / float(modulus)
    )


def totals(factors: DataFrame, rank: int) -> Totals:
    """Add up a factor table, a Gram matrix for each task and then one value for each place in it."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank + 2, rank))
        for batch in batches:
            x, copies = matrix(batch.column("features"), batch.num_rows), batch.column("copies").to_numpy()
            total[:rank] += (x * copies[:, None]).T @ x
            total[rank] += copies @ x
            total[rank + 1, 0] += batch.column("seen").to_numpy().sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = factors.select("copies", "features", "seen").mapInArrow(added, "place long, value double")
    total = np.zeros((rank + 2) * rank)
    for row in sums.groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[row["place"]] = row["value"]
    total = total.reshape(rank + 2, rank)
    return Totals(factors.agg(F.sum("copies")).first()[0], total[:rank], total[rank], float(total[rank + 1, 0]))


def ridge_step(own: Fixed, other: Fixed, factors: DataFrame, known: Totals, padding: int, reg: float, fill: float) -> DataFrame:
    """New factors of one side: ``(V'V + reg * N * I) u = V'r`` over all ``N`` cells of each row.

    The cells are dealt out by this side in ``own`` and in ``other`` by the other one, whose ``factors``
    are fixed and add up to ``known``.
    With ``c`` for the fill value, ``V'r`` is the sum of ``(r - c) v`` over filled cells plus ``c``
    times the sum of all ``v``.  ``seen`` keeps the product of that first part with the new factors.
    """
    rank = len(known.features)
    given = factors.where(F.col("id").isNotNull()).select(F.col("id").alias(other.key), "features")
    parts = [F.sum((F.col("rating") - F.lit(fill)) * F.get("features", F.lit(k))) for k in range(rank)]
    joined = join_for_sums(own, other, given, 8 * (rank + 1) * known.rows)
    filled = joined.groupBy(F.col(own.key).alias("id")).agg(F.array(*parts).alias("features"))
    system = known.gram + reg * known.rows * np.eye(rank)

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filled = matrix(batch.column("features"), batch.num_rows)
            x = np.linalg.solve(system, (filled + fill * known.features).T).T
            lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, rank, dtype=np.int32), x.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), lists, pa.array((x * filled).sum(axis=1))], ["id", "copies", "features", "seen"]
            )

    empty = factors.sparkSession.createDataFrame([(None, padding, [0.0] * rank)] if padding else [], "id long, copies long, features array<double>")
    return filled.select("id", F.lit(1).cast("long").alias("copies"), "features").union(empty).mapInArrow(solved, FACTORS)


def rmse_filled(squares: float, users: Totals, movies: Totals, fill: float) -> float:
    """RMSE over all cells, without building them or joining the filled ones again.

    With ``p`` for a prediction and ``c`` for the fill value, the squared errors are ``(c - p)^2`` over
    all cells, plus ``r^2 - c^2 - 2 (r - c) p`` over the filled ones.  ``squares`` is the sum of the
    first two of these terms; that of ``(r - c) p`` came with the movies' last half-step.
    """
    n = users.rows * movies.rows
    every = fill * fill * n - 2 * fill * float(users.features @ movies.features) + float((users.gram * movies.gram).sum())
    return math.sqrt(max(every + squares - 2 * movies.seen, 0.0) / n)


def als_full_rank(
    cells: DataFrame,
    start: Column,
    rank: int,
    iterations: int = 10,
    reg: float = 0.01,
    fill: float = -1.0,
    shape: tuple[int, int] | None = None,
    done: tuple[int, DataFrame, DataFrame, list[float]] | None = None,
    on_round: Callable[[int, DataFrame, DataFrame, float], tuple[DataFrame, DataFrame]] | None = None,
) -> tuple[DataFrame, DataFrame, list[tuple[int, float]]]:
    """``(users, movies, [(iteration, rmse)])`` from the movies' factors ``start``, an array over ``id``.

    ``shape`` declares the numbers of users and movies, at least those with a cell.  Each round solves
    all users against the movies, then all movies against the new users.  ``done`` resumes after a
    finished round ``(round, users, movies, rmses)``; ``on_round`` is called after every round and may
    return stored copies of the factors to go on with.
    """
    cells = cut_lineage(cells.select(USER, MOVIE, "rating"))
    found = cells.agg(
        F.count_distinct(USER), F.count_distinct(MOVIE), F.sum(F.col("rating") * F.col("rating") - F.lit(fill * fill))
    ).first()
    m, n = shape or (found[0], found[1])
    if m < found[0] or n < found[1]:
        raise ValueError("shape must be at least the number of distinct users and movies")
    if not m or not n:
        raise ValueError("there is no cell to factorize")
    by_movie, by_user = fixed(cells, MOVIE, USER), fixed(cells, USER, MOVIE)
    if done is None:
        users, history = None, []
        movies = cut_lineage(start_factors(cells.select(F.col(MOVIE).alias("id")).distinct(), start, n - found[1], rank))
    else:
        _, users, movies, rmses = done
        history = list(enumerate(rmses, start=1))
    of_movies = totals(movies, rank)
    for r in range(len(history) + 1, iterations + 1):
        users = cut_lineage(ridge_step(by_user, by_movie, movies, of_movies, m - found[0], reg, fill))
        of_users = totals(users, rank)
        movies = cut_lineage(ridge_step(by_movie, by_user, users, of_users, n - found[1], reg, fill))
        of_movies = totals(movies, rank)
        history.append((r, rmse_filled(found[2] or 0.0, of_users, of_movies, fill)))
        if on_round is not None:
            users, movies = on_round(r, users, movies, history[-1][1])
    return users, movies, history
