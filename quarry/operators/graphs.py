"""Undirected graphs: simple edge lists, components, Laplacians and spectral splits.

Edges are ``(src, dst)`` with ``src <= dst`` after :func:`undirected_graph`;
nodes are ``(node)``.  Iterative parts (components, Lanczos) keep their
state in small per-node tables that are checkpointed each round; the driver
holds only loop control and scalars (Lanczos' tridiagonal coefficients).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.operators.fixed import fixed, join_fixed
from quarry.operators.grouped import grouped_fiedler_vector
from quarry.session import cut_lineage, new_run_folder

SNAP = 1e-7


def undirected_graph(edges: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per distinct unordered pair, ``src <= dst``; self-loops stay once."""
    return edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def simple_edges(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs without self-loops."""
    return undirected_graph(edges).where(F.col("src") != F.col("dst"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every id that is an endpoint of some row, self-loop-only nodes included."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    """``(src, dst)`` and ``(dst, src)`` for every simple edge."""
    return edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges with both ends in ``nodes(node)``."""
    keep = nodes.select("node")
    return edges.join(keep.withColumnRenamed("node", "src"), "src", "left_semi").join(
        keep.withColumnRenamed("node", "dst"), "dst", "left_semi"
    ).select("src", "dst")


def degrees(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, degree)``: distinct other neighbours, 0 for nodes without edges."""
    deg = both_directions(edges).groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    return nodes.select("node").join(deg, "node", "left").select(
        "node", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")
    )


def laplacian(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sparse ``L = D - A`` as ``(i, j, value)``: degrees on the diagonal, -1 per neighbour pair."""
    diag = degrees(edges, nodes).select(
        F.col("node").alias("i"), F.col("node").alias("j"), F.col("degree").cast("double").alias("value")
    )
    off = both_directions(edges).select(F.col("src").alias("i"), F.col("dst").alias("j"), F.lit(-1.0).alias("value"))
    return diag.unionByName(off)


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)``: the lowest node id of each node's connected component.

    Minimum-label propagation with pointer jumping: each round a node takes
    the smallest label among itself and its neighbours, then the label of
    its label.  Labels only decrease and always name a node of the same
    component, so the process ends with the component minimum.  The number
    of labels that change is observed while a round is written; the first
    round without a change is the last.
    """
    links = cut_lineage(both_directions(edges))
    labels = cut_lineage(nodes.select("node", F.col("node").alias("component")))
    for _ in range(max_rounds):
        lowest = links.join(labels.select(F.col("node").alias("dst"), F.col("component").alias("_c")), "dst").groupBy(
            F.col("src").alias("node")
        ).agg(F.min("_c").alias("_m"))
        step = labels.join(lowest, "node", "left").select(
            "node", F.col("component").alias("_old"), F.least("component", F.coalesce("_m", "component")).alias("component")
        )
        jumped = step.join(
            step.select(F.col("node").alias("component"), F.col("component").alias("_cc")), "component", "left"
        ).select("node", "_old", F.coalesce("_cc", "component").alias("component"))
        changes = Observation()
        labels = cut_lineage(
            jumped.observe(changes, F.count_if(F.col("component") != F.col("_old")).alias("n")).select("node", "component")
        )
        if not changes.get["n"]:
            return labels
    raise RuntimeError("connected components did not converge")


def component_sizes(labels: DataFrame) -> DataFrame:
    """``(node, component, size)``."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def lowest_component(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, bool]:
    """Nodes of the component holding the lowest node id, and whether that is all nodes."""
    labels = connected_components(edges, nodes)
    low = labels.agg(F.min("node")).first()[0]
    part = labels.where(F.col("component") == F.lit(low)).select("node")
    n_all = labels.count()
    part = cut_lineage(part)
    return part, part.count() == n_all


def _columns(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


STEP = "node long, degree long, v array<double>, before array<double>, product array<double>"


def _lanczos_block(batch: pa.RecordBatch) -> np.ndarray:
    """``[L v, v, before, 1]`` of the nodes in a batch, side by side."""
    v = _columns(batch, "v")
    product = batch.column("degree").to_numpy()[:, None] * v - _columns(batch, "product")
    return np.hstack([product, v, _columns(batch, "before"), np.ones((len(v), 1))])


def _block_gram(table: DataFrame, width: int) -> np.ndarray:
    """The Gram matrix of :func:`_lanczos_block` over all nodes: added up per task, then per entry."""

    def added(batches):
        total = np.zeros((width, width))
        for batch in batches:
            block = _lanczos_block(batch)
            total += block.T @ block
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = table.mapInArrow(added, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.toPandas()
    total = np.zeros(width * width)
    total[found["place"]] = found["value"]
    return total.reshape(width, width)


def _next_block(table: DataFrame, mix: np.ndarray, before: str = "v") -> DataFrame:
    """``(node, degree, v, before)`` with the columns of :func:`_lanczos_block` mixed into a new ``v``."""

    def mixed(batches):
        for batch in batches:
            columns = [batch.column("node"), batch.column("degree"), _lists(_lanczos_block(batch) @ mix), batch.column(before)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "degree", "v", "before"])

    return table.mapInArrow(mixed, STEP.rsplit(",", 1)[0])


def fiedler_vector(
    edges: DataFrame, nodes: DataFrame, tol: float = 1e-11, max_iter: int = 5000, block: int | None = None
) -> tuple[DataFrame, float]:
    """Second-smallest eigenpair of the Laplacian of a connected graph.

    Graphs of more than 500 nodes are first tried by their dense groups
    (:mod:`quarry.operators.grouped`), which takes far fewer steps where there are such groups.

    Otherwise, block Lanczos iteration: each step multiplies ``block`` vectors by the Laplacian at once, which
    takes far fewer passes over the edges than one vector needs.  The edges are dealt into buckets
    once, so a step moves only the nodes' values.  All vectors are kept orthogonal to the constant one,
    whose eigenvalue is 0.  The driver holds the block tridiagonal matrix; the iteration stops when
    the residual of its smallest eigenvalue is below ``tol`` times the Gershgorin bound on the
    spectrum, and the eigenvector is added up from the stored steps.

    Without ``block``, there is one vector for every 90 nodes, at most 32.  Graphs with few different
    eigenvalues exhaust a block early; then the iteration starts again with one vector.

    Returns ``((node, value), eigenvalue)`` with the vector of unit length.
    """
    spark = nodes.sparkSession
    deg = cut_lineage(degrees(edges, nodes))
    n = deg.count()
    if n < 2:
        raise ValueError("a Fiedler vector needs at least two nodes")
    b = block or min(32, max(1, n // 90))
    links = fixed(both_directions(edges), "dst", "src")
    if block is None and n > 500 and (found := grouped_fiedler_vector(links, deg)):
        return found
    scale = max(2.0 * (deg.agg(F.max("degree")).first()[0] or 0), 1.0)

    zeros = F.array_repeat(F.lit(0.0), b)
    start = F.transform(F.sequence(F.lit(1), F.lit(b)), lambda k: F.xxhash64("node", k).cast("double") / 2.0**63)
    # The hashed start takes the place of a product, so that the first mix makes it orthonormal.
    table = cut_lineage(
        deg.select("node", F.lit(0).cast("long").alias("degree"), zeros.alias("v"), zeros.alias("before"), start.alias("product"))
    )
    paths: list[str] = []
    diagonal: list[np.ndarray] = []
    below: list[np.ndarray] = []
    for step in range(max_iter + 1):
        gram = _block_gram(table, 3 * b + 1)
        # What is left of the product without its parts along the last two blocks and the constant vector.
        mix = np.zeros((3 * b + 1, b))
        mix[:b] = np.eye(b)
        if step:
            own = (gram[b : 2 * b, :b] + gram[:b, b : 2 * b].T) / 2
            diagonal.append((own + own.T) / 2)
            mix[b : 2 * b] = -diagonal[-1]
            if step > 1:
                mix[2 * b : 3 * b] = -below[-1].T
        mix, rest, weak = _orthonormal(mix, gram, n)
        state = _next_block(table, mix)
        if weak:
            # Little is left, so rounding errors weigh much: measure it again now that it has been magnified.
            state = cut_lineage(state).withColumn("product", F.col("v"))
            gram = _block_gram(state, 3 * b + 1)
            again = np.zeros((3 * b + 1, b))
            again[b : 2 * b] = np.eye(b)
            again[2 * b : 3 * b] = -gram[2 * b : 3 * b, b : 2 * b]
            again, more, weak = _orthonormal(again, gram, n)
            rest = more @ rest
            state = _next_block(state, again, before="before")
        if step and (step % 5 == 0 or weak or np.linalg.norm(rest) < tol * scale):
            theta, vectors = np.linalg.eigh(_block_tridiagonal(diagonal, below))
            if np.linalg.norm(rest @ vectors[-b:, 0]) < tol * scale:
                break
        if weak and b > 1:
            return fiedler_vector(edges, nodes, tol, max_iter, block=1)
        if step:
            below.append(rest)
        if not step:
            state = state.drop("degree").join(deg, "node").select("node", "degree", "v", "before")
        sent = join_fixed(links, state.select(F.col("node").alias("dst"), "v"))
        received = sent.groupBy(F.col("src").alias("node")).agg(F.array(*[F.sum(F.get("v", F.lit(k))) for k in range(b)]).alias("_sum"))
        product = F.coalesce("_sum", zeros).alias("product")
        path = new_run_folder(spark, "lanczos-step")
        state.join(received, "node", "left").select("node", "degree", "v", "before", product, F.lit(step).alias("step")).write.parquet(path)
        paths.append(path)
        table = spark.read.schema(STEP).parquet(path)
    else:
        raise RuntimeError("Lanczos did not converge; raise max_iter")

    weights = vectors[:, 0].reshape(-1, b)

    def combined(batches):
        for batch in batches:
            value = (_columns(batch, "v") * weights[batch.column("step").to_numpy()]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(value)], ["node", "value"])

    steps = spark.read.schema("node long, v array<double>, step int").parquet(*paths)
    ritz = cut_lineage(steps.mapInArrow(combined, "node long, value double").groupBy("node").agg(F.sum("value").alias("value")))
    norm = math.sqrt(ritz.agg(F.sum(F.col("value") * F.col("value"))).first()[0])
    return ritz.select("node", (F.col("value") / F.lit(norm)).alias("value")), float(theta[0])


def _orthonormal(mix: np.ndarray, gram: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Change ``mix`` so that the mixed columns have length 1, right angles and no constant part.

    ``gram`` belongs to the columns that are mixed, the last of them all ones.  Also returns what turns
    the new columns back into the old ones, and whether some were too short to be measured well.
    """
    mix = mix.copy()
    mix[-1] = -(gram[-1] @ mix) / n
    squares, axes = np.linalg.eigh(mix.T @ gram @ mix)
    size = max(np.abs(np.diag(gram)[:-1]).max(), 1e-300)
    lengths = np.sqrt(np.maximum(squares, 1e-16 * size))
    return mix @ (axes / lengths), lengths[:, None] * axes.T, bool(squares[0] < 1e-7 * size)


def _block_tridiagonal(diagonal: list[np.ndarray], below: list[np.ndarray]) -> np.ndarray:
    b = len(diagonal[0])
    full = np.zeros((len(diagonal) * b, len(diagonal) * b))
    for i, own in enumerate(diagonal):
        here, there = slice(i * b, (i + 1) * b), slice((i + 1) * b, (i + 2) * b)
        full[here, here] = own
        if i + 1 < len(diagonal):
            full[there, here] = below[i]
            full[here, there] = below[i].T
    return full


def canonical_sign(vector: DataFrame, snap: float = SNAP) -> DataFrame:
    """Snap entries below ``snap`` in magnitude to 0 and make the lowest-id non-zero entry negative."""
    snapped = vector.select("node", F.when(F.abs("value") < snap, F.lit(0.0)).otherwise(F.col("value")).alias("value"))
    first = snapped.where(F.col("value") != 0).agg(F.min_by("value", "node")).first()[0]
    flip = -1.0 if first is not None and first > 0 else 1.0
    return snapped.select("node", (F.col("value") * F.lit(flip) + F.lit(0.0)).alias("value"))


def _halves(edges: DataFrame, nodes: DataFrame, connected: bool) -> tuple[DataFrame, bool]:
    """The sides of :func:`spectral_bisect`, and whether side 0 is a connected component."""
    if not connected:
        part, connected = lowest_component(edges, nodes)
    if not connected:
        sides = nodes.select("node").join(part.select("node", F.lit(0).alias("_s")), "node", "left")
        return sides.select("node", F.coalesce("_s", F.lit(1)).cast("int").alias("side")), True
    vector, _ = fiedler_vector(edges, nodes)
    signed = canonical_sign(vector)
    return signed.select("node", F.when(F.col("value") < 0, 0).otherwise(1).cast("int").alias("side")), False


def spectral_bisect(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, side)``: side 0 for negative Fiedler entries, else 1.

    A disconnected graph is split into the component holding the lowest
    node id (side 0) and everything else (side 1).
    """
    return _halves(edges, nodes, connected=False)[0]


def spectral_communities(edges: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """``(node, community)`` from repeated bisection of the largest part.

    Starting from one part with all nodes, until there are ``k`` parts the
    part with most nodes (earliest in the list on a tie) is removed and its
    two halves, side 0 first, are appended.  Each half-split works on the
    subgraph the part induces.  ``community`` is the final list position.
    """
    n_nodes = nodes.count()
    if not 1 <= k <= n_nodes:
        raise ValueError("k must lie between 1 and the number of nodes")
    spark = nodes.sparkSession
    assignment = cut_lineage(nodes.select("node", F.lit(0).alias("part")))
    order = [0]
    next_id = 1
    joined = set()  # Parts known to be connected.
    while len(order) < k:
        sizes = {r["part"]: r["n"] for r in assignment.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
        target = max(order, key=lambda p: (sizes.get(p, 0), -order.index(p)))
        members = cut_lineage(assignment.where(F.col("part") == target).select("node"))
        sub = cut_lineage(induced_subgraph(edges, members))
        sides, component = _halves(sub, members, target in joined)
        low, high = next_id, next_id + 1
        if component:
            joined.add(low)
        next_id += 2
        relabel = sides.select("node", F.when(F.col("side") == 0, low).otherwise(high).alias("_new"))
        assignment = cut_lineage(
            assignment.join(relabel, "node", "left").select("node", F.coalesce("_new", "part").alias("part"))
        )
        order.remove(target)
        order += [low, high]
    positions = spark.createDataFrame([(p, i) for i, p in enumerate(order)], "part int, community long")
    return assignment.join(F.broadcast(positions), "part").select("node", "community")


def without_top_degree(edges: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """Induced subgraph without the ``count`` highest-degree nodes (ties: lower id).

    Returns ``(src, dst)``: kept edges, plus ``(n, n)`` for each kept node
    left without a kept edge.  The removed set has ``count`` rows and is
    broadcast.
    """
    deg = degrees(edges, nodes)
    hubs = deg.orderBy(F.col("degree").desc(), F.col("node").asc()).limit(count).select("node")
    hubs = F.broadcast(cut_lineage(hubs))
    kept_nodes = nodes.select("node").join(hubs, "node", "left_anti")
    kept = induced_subgraph(edges, kept_nodes)
    touched = graph_nodes(kept)
    lonely = kept_nodes.join(touched, "node", "left_anti").select(F.col("node").alias("src"), F.col("node").alias("dst"))
    return kept.unionByName(lonely)
