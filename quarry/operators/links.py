"""Link analysis on directed graphs ``(src, dst)``: adjacency, degrees and HITS.

HITS and PageRank deal the distinct edges into buckets once (:mod:`quarry.operators.fixed`), by source
and, for HITS, by target.  A half-round then joins them with the current scores and sums up by the
other end: scores and partial sums move, edges don't, and popular nodes are split over buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from quarry.operators.fixed import Fixed, fixed, join_fixed
from quarry.session import cut_lineage


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs; self-loops stay."""
    return edges.select("src", "dst").distinct()


def adjacency(edges: DataFrame, direction: str = "out") -> DataFrame:
    """``(node, neighbours, n)``: sorted distinct out- or in-neighbours per node."""
    if direction == "out":
        node, other = "src", "dst"
    elif direction == "in":
        node, other = "dst", "src"
    else:
        raise ValueError("direction must be 'out' or 'in'")
    flat = distinct_edges(edges)
    return flat.groupBy(F.col(node).alias("node")).agg(
        F.sort_array(F.collect_list(other)).alias("neighbours"), F.count(F.lit(1)).alias("n")
    )


def degrees(edges: DataFrame) -> DataFrame:
    """``(node, out_degree, in_degree)`` over distinct edges; either may be 0."""
    flat = distinct_edges(edges)
    ends = flat.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("node").agg(
        F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree")
    )


def _normalized(sums: DataFrame) -> DataFrame:
    top = sums.agg(F.max("score")).first()[0]
    return sums.select("node", (F.col("score") / F.lit(top)).alias("score"))


def _passed_on(edges: DataFrame | Fixed, scores: DataFrame, source: str, target: str) -> DataFrame:
    """``(node, score)``: what the scores of all ``source`` nodes add up to at each ``target``."""
    carried = scores.select(F.col("node").alias(source), F.col("score").alias("_score"))
    joined = join_fixed(edges, carried) if isinstance(edges, Fixed) else edges.join(carried, source)
    return joined.groupBy(F.col(target).alias("node")).agg(F.sum("_score").alias("score"))


def authority_step(edges: DataFrame | Fixed, hubs: DataFrame) -> DataFrame:
    """``a(v) = sum of h(u) over u -> v``, divided by the largest such sum."""
    return _normalized(cut_lineage(_passed_on(edges, hubs, "src", "dst")))


def hub_step(edges: DataFrame | Fixed, authorities: DataFrame) -> DataFrame:
    """``h(u) = sum of a(v) over u -> v``, divided by the largest such sum."""
    return _normalized(cut_lineage(_passed_on(edges, authorities, "dst", "src")))


def initial_hubs(edges: DataFrame) -> DataFrame:
    """Hub 1 on every node with an out-edge."""
    return edges.select(F.col("src").alias("node")).distinct().select("node", F.lit(1.0).alias("score"))


def hits(
    edges: DataFrame,
    iterations: int = 5,
    start: tuple[int, DataFrame, DataFrame] | None = None,
    on_round: Callable[[int, DataFrame, DataFrame], tuple[DataFrame, DataFrame]] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """HITS for a fixed number of rounds: returns ``(hubs, authorities)``.

    Each round computes authorities from the hubs, then hubs from the new
    authorities, each normalized by its maximum.  Nodes without in-edges
    have no authority row and nodes without out-edges no hub row.

    ``start`` resumes after a finished round ``(round, hubs, authorities)``;
    ``on_round(round, hubs, authorities)`` is called after every round and
    may return persisted copies to continue from.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    flat = cut_lineage(distinct_edges(edges))
    by_source, by_target = fixed(flat, "src", "dst"), fixed(flat, "dst", "src")
    if start is None:
        done, hubs, auths = 0, initial_hubs(flat), None
    else:
        done, hubs, auths = start
    for r in range(done + 1, iterations + 1):
        auths = authority_step(by_source, hubs)
        hubs = hub_step(by_target, auths)
        if on_round is not None:
            hubs, auths = on_round(r, hubs, auths)
    return hubs, auths


def scores_long(hubs: DataFrame, authorities: DataFrame) -> DataFrame:
    """``(node, role, score)`` with role ``hub`` or ``authority``."""
    return hubs.select("node", F.lit("hub").alias("role"), "score").unionByName(
        authorities.select("node", F.lit("authority").alias("role"), "score")
    )


def top_scores(scores: DataFrame, k: int, tolerance: float = 1e-12) -> DataFrame:
    """The ``k`` highest scores: ``(rank, node, score)``.

    Neighbours in descending order whose scores differ by less than ``tolerance``, relative to the
    higher one, are tied and ranked by node.  Only scores that can be among the first ``k`` are
    ordered in one place.
    """
    last = scores.orderBy(F.col("score").desc()).limit(k).agg(F.min("score")).first()[0]
    if last is None:
        return scores.select(F.lit(0).alias("rank"), "node", "score").limit(0)
    # A run of ties may go on below the last score, a little further with each neighbour.
    near = scores.where(F.col("score") >= F.lit(last - abs(last) * tolerance * 1000))
    down = Window.orderBy(F.col("score").desc(), "node")
    above = F.lag("score").over(down)
    starts = F.when(above - F.col("score") <= F.abs(above) * tolerance, 0).otherwise(1)
    runs = near.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(down))
    rank = F.row_number().over(Window.orderBy("_run", "node")).cast("int")
    return runs.select(rank.alias("rank"), "node", "score").where(F.col("rank") <= k)


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7, max_rounds: int = 1000) -> DataFrame:
    """``(node, score)``: PageRank of every endpoint of ``edges``, within ``tolerance`` of the fixed point.

    The score of node ``v`` is ``(1 - damping) / N + damping * (sum of score(u) / out(u) over u -> v +
    D / N)``, where ``D`` is the score of all nodes without out-edges, so all scores sum to 1.
    Repeated edges count once and self-loops stay.

    Each round brings the scores nearer to the fixed point by ``damping`` at least, in the sum of
    absolute differences.  The loop ends when what is left of that sum can't change the smallest
    possible score, ``(1 - damping) / N``, by more than ``tolerance`` relative.
    """
    flat = cut_lineage(distinct_edges(edges))
    by_source = fixed(flat, "src", "dst")
    nodes = cut_lineage(degrees(flat).select("node", F.col("out_degree").alias("out")))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    state = nodes.select("node", "out", F.lit(1.0 / n).alias("score"))
    loose = nodes.where("out = 0").count() / n
    for _ in range(max_rounds):
        shares = state.where("out > 0").select("node", (F.col("score") / F.col("out")).alias("score"))
        received = _passed_on(by_source, shares, "src", "dst").withColumnRenamed("score", "_in")
        score = (1 - damping) / n + damping * (F.coalesce("_in", F.lit(0.0)) + loose / n)
        seen = Observation()
        moved = state.join(received, "node", "left").select("node", "out", score.alias("score"), F.col("score").alias("_old"))
        moved = moved.observe(
            seen,
            F.sum(F.abs(F.col("score") - F.col("_old"))).alias("change"),
            F.sum(F.when(F.col("out") == 0, F.col("score")).otherwise(0.0)).alias("loose"),
        )
        state = cut_lineage(moved.select("node", "out", "score", "_old")).drop("_old")
        loose = seen.get["loose"]
        if seen.get["change"] * damping / (1 - damping) <= tolerance * (1 - damping) / n:
            return state.select("node", "score")
    raise RuntimeError("PageRank did not converge; raise max_rounds")
