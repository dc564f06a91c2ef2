"""Graph operators: Laplacian, components, Fiedler vector and spectral splits."""

import numpy as np

from quarry.operators import graphs


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def test_laplacian_rows_sum_to_zero(spark):
    raw = _edges(spark, [(1, 2), (2, 1), (2, 3), (3, 3), (4, 4)])
    edges, nodes = graphs.simple_edges(raw), graphs.graph_nodes(raw)
    lap = graphs.laplacian(edges, nodes)
    sums = {r["i"]: r["s"] for r in lap.groupBy("i").agg({"value": "sum"}).withColumnRenamed("sum(value)", "s").collect()}
    assert sums == {1: 0.0, 2: 0.0, 3: 0.0, 4: 0.0}
    diag = {r["i"]: r["value"] for r in lap.where("i = j").collect()}
    assert diag == {1: 1.0, 2: 2.0, 3: 1.0, 4: 0.0}


def test_components_label_by_lowest_id(spark):
    raw = _edges(spark, [(5, 3), (3, 9), (7, 8), (10, 10)])
    edges, nodes = graphs.simple_edges(raw), graphs.graph_nodes(raw)
    got = {r["node"]: (r["component"], r["size"]) for r in graphs.component_sizes(graphs.connected_components(edges, nodes)).collect()}
    assert got == {3: (3, 3), 5: (3, 3), 9: (3, 3), 7: (7, 2), 8: (7, 2), 10: (10, 1)}


def test_fiedler_vector_of_a_path(spark):
    raw = _edges(spark, [(1, 2), (2, 3), (3, 4)])
    edges, nodes = graphs.simple_edges(raw), graphs.graph_nodes(raw)
    vec, lam = graphs.fiedler_vector(edges, nodes)
    got = {r["node"]: r["value"] for r in graphs.canonical_sign(vec).collect()}
    assert abs(lam - 0.585786) < 1e-6
    want = {1: -0.653281, 2: -0.270598, 3: 0.270598, 4: 0.653281}
    assert all(abs(got[k] - v) < 1e-6 for k, v in want.items())


def test_fiedler_matches_numpy_on_random_graph(spark):
    rng = np.random.default_rng(3)
    n = 30
    pairs = {(i, i + 1) for i in range(n - 1)}
    pairs |= {tuple(sorted(rng.choice(n, 2, replace=False).tolist())) for _ in range(40)}
    raw = _edges(spark, sorted(pairs))
    edges, nodes = graphs.simple_edges(raw), graphs.graph_nodes(raw)
    vec, lam = graphs.fiedler_vector(edges, nodes)
    a = np.zeros((n, n))
    for i, j in pairs:
        a[i, j] = a[j, i] = 1
    w, v = np.linalg.eigh(np.diag(a.sum(1)) - a)
    x = v[:, 1] if v[0, 1] < 0 else -v[:, 1]
    got = {r["node"]: r["value"] for r in graphs.canonical_sign(vec).collect()}
    assert abs(lam - w[1]) < 1e-8
    assert max(abs(got[i] - x[i]) for i in range(n)) < 1e-6


def test_communities_of_clique_and_triangle(spark):
    clique = [(a, b) for a in range(1, 5) for b in range(a + 1, 5)]
    raw = _edges(spark, clique + [(5, 6), (6, 7), (5, 7), (4, 5)])
    edges, nodes = graphs.simple_edges(raw), graphs.graph_nodes(raw)
    got = {r["node"]: r["community"] for r in graphs.spectral_communities(edges, nodes, 2).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 0, 5: 1, 6: 1, 7: 1}


def test_disconnected_bisect_splits_lowest_component(spark):
    raw = _edges(spark, [(1, 2), (3, 4), (4, 5)])
    edges, nodes = graphs.simple_edges(raw), graphs.graph_nodes(raw)
    got = {r["node"]: r["side"] for r in graphs.spectral_bisect(edges, nodes).collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 1, 5: 1}


def test_without_top_degree_keeps_isolated_nodes(spark):
    raw = _edges(spark, [(1, 2), (1, 3), (1, 4), (2, 3), (5, 5)])
    edges, nodes = graphs.simple_edges(raw), graphs.graph_nodes(raw)
    got = {(r["src"], r["dst"]) for r in graphs.without_top_degree(edges, nodes, 1).collect()}
    assert got == {(2, 3), (4, 4), (5, 5)}


def test_components_of_a_long_path_with_large_ids(spark):
    base = 10**17
    edges = spark.createDataFrame([(base + i, base + i + 1) for i in range(12)] + [(5, 6)], "src long, dst long")
    labels = graphs.connected_components(edges, graphs.graph_nodes(edges))
    got = {r["node"]: r["component"] for r in labels.collect()}
    assert got == {**{base + i: base for i in range(13)}, 5: 5, 6: 5}


def test_fiedler_vector_from_blocks_matches_numpy(spark):
    rng = np.random.default_rng(6)
    # Two groups with few links between them.
    pairs = {(min(a, b), max(a, b)) for a, b in rng.integers(0, 120, (900, 2)).tolist() if a != b and (a < 70) == (b < 70)}
    pairs |= {(i, i + 1) for i in range(119)} | {(3, 100), (20, 90)}
    a = np.zeros((120, 120))
    for i, j in pairs:
        a[i, j] = a[j, i] = 1
    values, vectors = np.linalg.eigh(np.diag(a.sum(axis=1)) - a)
    edges = spark.createDataFrame(sorted(pairs), "src long, dst long")
    vector, value = graphs.fiedler_vector(edges, graphs.graph_nodes(edges), block=4)
    found = np.array([r["value"] for r in vector.orderBy("node").collect()])
    assert abs(value - values[1]) < 1e-9
    assert np.allclose(found * np.sign(found[0]), vectors[:, 1] * np.sign(vectors[0, 1]), atol=1e-8)


def test_communities_look_for_components_only_where_there_may_be_several(spark, monkeypatch):
    searched = []
    search = graphs.lowest_component
    monkeypatch.setattr(graphs, "lowest_component", lambda edges, nodes: searched.append(nodes.count()) or search(edges, nodes))
    raw = _edges(spark, [(1, 2), (2, 3), (3, 4), (4, 5), (8, 9)])
    found = graphs.spectral_communities(graphs.simple_edges(raw), graphs.graph_nodes(raw), 3)
    assert {r["node"]: r["community"] for r in found.collect()} == {1: 1, 2: 1, 3: 2, 4: 2, 5: 2, 8: 0, 9: 0}
    assert searched == [7]
