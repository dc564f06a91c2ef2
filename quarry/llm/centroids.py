"""K-means over whole-number vectors, exact, that rereads only vectors near a border.

Every vector is stored with its cluster and its margin: how much farther its second-nearest
centroid is.  When centroids move, a vector can change its cluster only if the moves use up that
margin.  How much nearer a moved centroid can come is bounded for a whole cluster at once: its
vectors lie in a sphere, and in the plane through the sphere's centre and both places of the
centroid, the angle between the move and the sphere shortens the move.  The table is sorted by
margin, so a round reads little more than the vectors whose margin may be used up, and compares
these with all centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

# Squared distances of longer components don't fit 64 bits.
LARGEST = 2**17
# The margins are stored anew once a round would have to compare more than this share of all vectors.
STALE = 0.5


def whole_vectors(embeddings: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``x``: components times ``scale``, rounded down, of vectors with ``size`` finite ones."""
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    too_long = F.raise_error(F.lit(f"components of {LARGEST} and more are not supported"))
    whole = F.transform(
        "embedding",
        lambda v: F.when(F.abs(v) < LARGEST, F.floor(v.cast("double") * scale).cast("int")).otherwise(too_long.cast("int")),
    )
    return embeddings.where((F.size("embedding") == size) & usable).select("vec_id", whole.alias("x"))


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """One row for each vector, one column for each centroid, in whole numbers."""
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(axis=1)


def vectors_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, -1)


def with_margins(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``x``, ``cluster``, distance to its centroid and ``margin``, written, sorted by margin."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squares = squared_distances(vectors_of(batch), centroids)
            near = np.sqrt(np.partition(squares, min(1, len(centroids) - 1), axis=1)[:, :2].astype(float))
            margin = near[:, 1] - near[:, 0] if len(centroids) > 1 else np.full(len(near), np.inf)
            cluster = squares.argmin(axis=1).astype(np.int32)  # The first of equal ones.
            columns = [batch.column("vec_id"), batch.column("x"), pa.array(cluster), pa.array(near[:, 0]), pa.array(margin)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "x", "cluster", "distance", "margin"])

    schema = "vec_id long, x array<int>, cluster int, distance double, margin double"
    found = vectors.select("vec_id", "x").mapInArrow(compared, schema)
    return cut_lineage(found.sortWithinPartitions("cluster", "margin"))


def approach(center: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """The most that any point of a sphere comes nearer to a centroid that moves from ``old`` to ``new``.

    From the middle of the move, a point at angle ``a`` to its direction gains at most ``cos(a)``
    times the move: the difference of squared distances is twice the product of move, distance from
    the middle and ``cos(a)``, and the sum of both distances is at least twice that from the middle.
    """
    move = np.linalg.norm(new - old)
    away = center - (old + new) / 2
    reach = np.linalg.norm(away)
    if move == 0 or reach <= radius:
        return float(move)
    angle = np.arccos(np.clip(away @ (new - old) / (reach * move), -1, 1)) - np.arcsin(radius / reach)
    return float(move * np.cos(np.clip(angle, 0, np.pi / 2)))


def used_margins(anchors: np.ndarray, radii: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each cluster, the margin below which its vectors may have another nearest centroid now."""
    used = np.zeros(len(anchors))
    for i, center in enumerate(anchors):
        others = [approach(center, radii[i], anchors[j], centroids[j]) for j in range(len(anchors)) if j != i]
        used[i] = np.linalg.norm(centroids[i] - center) + max(others, default=0.0)
    return used + 1e-6 * (1 + radii)  # Far above the rounding errors of the stored distances.


def sums(rows: DataFrame, k: int, size: int, centroids: np.ndarray | None = None) -> np.ndarray:
    """Sums of vectors, and their numbers in the last column, by stored cluster.

    With ``centroids``, how these sums change when the rows go to their nearest centroid instead.
    Tasks add up their own rows, so few values are shuffled.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            x = vectors_of(batch)
            x = np.column_stack((x, np.ones(len(x), np.int64)))
            cluster = batch.column("cluster").to_numpy()
            if centroids is None:
                for i in range(k):
                    total[i] += x[cluster == i].sum(axis=0)
            else:
                now = squared_distances(x[:, :-1], centroids).argmin(axis=1)
                for i in range(k):
                    total[i] += x[(now == i) & (cluster != i)].sum(axis=0) - x[(now != i) & (cluster == i)].sum(axis=0)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "value"])

    found = rows.select("x", "cluster").mapInArrow(added, "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(k * (size + 1), np.int64)
    for row in found.collect():  # At most one row for each component of each centroid.
        total[row["place"]] = row["value"]
    return total.reshape(k, size + 1)


def unsettled(used: np.ndarray) -> Column:
    """Whether a row's margin may be used up; simple enough to skip parts of sorted files."""
    chosen = F.lit(False)
    for i, margin in enumerate(used):
        chosen |= (F.col("cluster") == i) & (F.col("margin") <= float(margin))
    return chosen


def k_means(vectors: DataFrame, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, and the final centroids.

    ``vectors`` has ``vec_id`` and ``x``, arrays of whole numbers as long as the rows of ``start``.
    Each round assigns the vectors to the nearest centroid, the first of equally near ones, and moves
    every centroid to its vectors' mean, rounded down; one without vectors stays.  The result belongs
    to a last assignment after the rounds.
    """
    k, size = start.shape
    centroids, table = start.astype(np.int64), None
    for _ in range(rounds):
        if table is not None:
            near = table.where(unsettled(used_margins(anchors, radii, centroids)))
        # The count reads two small columns; comparing reads the vectors.
        if table is not None and near.count() <= STALE * stored[:, size].sum():
            total = stored + sums(near, k, size, centroids)
        else:
            table, anchors = with_margins(vectors if table is None else table, centroids), centroids
            farthest = {r["cluster"]: r["far"] for r in table.groupBy("cluster").agg(F.max("distance").alias("far")).collect()}
            radii = np.array([farthest.get(i, 0.0) for i in range(k)])
            total = stored = sums(table, k, size)
        counts = total[:, size:]
        centroids = np.where(counts > 0, total[:, :size] // np.maximum(counts, 1), centroids)
    if table is None:
        table, anchors, radii = with_margins(vectors, centroids), centroids, np.zeros(k)
    used = used_margins(anchors, radii, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, cluster = vectors_of(batch), batch.column("cluster").to_numpy().copy()
            near = batch.column("margin").to_numpy() <= used[cluster]
            cluster[near] = squared_distances(x[near], centroids).argmin(axis=1)
            distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    found = table.select("vec_id", "x", "cluster", "margin").mapInArrow(assigned, "vec_id long, cluster int, distance long")
    return found, centroids


def clustered(embeddings: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Every usable vector with its cluster and how tight the clusters are.

    Vectors with another number of components than ``size``, or with a null or infinite one or one
    that is no number, are left out.  The ``k`` vectors whose hashes of seed and id are lowest are the
    first centroids; of fewer vectors, all are.  A repeated row is a vector of its own, a null id is
    kept but starts no cluster while others can.  Returns ``vec_id``, ``cluster``, squared
    ``distance``, its sums ``cluster_inertia`` and ``inertia``, and ``centroid_sha256`` of the final
    centroid's components, joined by commas.  No usable vector, no rows.
    """
    vectors = whole_vectors(embeddings, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.select(order.alias("hash"), "x").orderBy(F.col("hash").asc_nulls_last(), "x").limit(k).collect()
    if not first:
        empty = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return embeddings.sparkSession.createDataFrame([], empty)
    found, centroids = k_means(vectors, np.array([r["x"] for r in first]), rounds)
    found = cut_lineage(found)
    sizes = {r["cluster"]: r["sum"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}

    def of_cluster(values: list) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)

    texts = [",".join(map(str, c)) for c in centroids.tolist()]
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([sizes.get(i, 0) for i in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(sizes.values())).cast("long").alias("inertia"),
        F.sha2(of_cluster(texts), 256).alias("centroid_sha256"),
    )
