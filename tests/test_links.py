"""HITS, PageRank and adjacency on worked examples, and a dense solve."""

import random

import numpy as np

from quarry.operators import links
from quarry.operators.fixed import fixed, join_fixed


def _edges(spark):
    return spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 3), (4, 3)], "src long, dst long")


def _scores(df):
    return {r["node"]: round(r["score"], 5) for r in df.collect()}


def test_hits_one_and_two_rounds(spark):
    hubs, auths = links.hits(_edges(spark), 1)
    assert _scores(auths) == {2: 0.33333, 3: 1.0}
    assert _scores(hubs) == {1: 1.0, 2: 0.75, 4: 0.75}
    hubs, auths = links.hits(_edges(spark), 2)
    assert _scores(auths) == {2: 0.4, 3: 1.0}
    assert _scores(hubs) == {1: 1.0, 2: 0.71429, 4: 0.71429}


def test_hits_resumes_from_a_finished_round(spark):
    hubs1, auths1 = links.hits(_edges(spark), 1)
    hubs, auths = links.hits(_edges(spark), 2, start=(1, hubs1, auths1))
    assert _scores(auths) == {2: 0.4, 3: 1.0}


def test_adjacency_and_degrees(spark):
    e = _edges(spark)
    out = {r["node"]: (list(r["neighbours"]), r["n"]) for r in links.adjacency(e, "out").collect()}
    assert out == {1: ([2, 3], 2), 2: ([3], 1), 4: ([3], 1)}
    deg = {r["node"]: (r["out_degree"], r["in_degree"]) for r in links.degrees(e).collect()}
    assert deg == {1: (2, 0), 2: (1, 1), 3: (0, 3), 4: (1, 0)}


def test_top_scores_breaks_ties_by_node(spark):
    s = spark.createDataFrame([(5, 1.0), (3, 0.5), (4, 0.5), (1, 0.1)], "node long, score double")
    got = [(r["rank"], r["node"]) for r in links.top_scores(s, 3).collect()]
    assert got == [(1, 5), (2, 3), (3, 4)]


def test_nearly_equal_scores_are_ranked_by_node(spark):
    scores = spark.createDataFrame([(9, 0.5), (4, 0.5 - 1e-15), (2, 0.25), (7, 1.0)], "node long, score double")
    assert [(r["rank"], r["node"]) for r in links.top_scores(scores, 2).collect()] == [(1, 7), (2, 4)]


def test_close_scores_on_a_rounding_border_are_tied(spark):
    # Rounded to 12 digits, the two close scores differ.
    scores = spark.createDataFrame([(9, 0.5000000000005001), (4, 0.50000000000049), (7, 1.0)], "node long, score double")
    assert [r["node"] for r in links.top_scores(scores, 3).collect()] == [7, 4, 9]
    assert links.top_scores(scores.limit(0), 3).count() == 0


def test_pagerank_equals_a_dense_solve(spark):
    draw = random.Random(2)
    # Node 0 gets a third of all votes; nodes 60 to 79 give none; some vote for themselves or twice.
    edges = [(draw.randrange(60), 0 if draw.random() < 0.33 else draw.randrange(80)) for _ in range(600)] + [(5, 5), (5, 5)]
    nodes = sorted({n for e in edges for n in e})
    n = len(nodes)
    system, constant = np.eye(n), np.full(n, 0.15 / n)
    out = {u: {v for s, v in edges if s == u} for u in nodes}
    for j, u in enumerate(nodes):
        for i, v in enumerate(nodes):
            system[i, j] -= 0.85 * ((v in out[u]) / len(out[u]) if out[u] else 1 / n)
    wanted = dict(zip(nodes, np.linalg.solve(system, constant)))
    frame = spark.createDataFrame(edges, "src long, dst long")
    found = {r["node"]: r["score"] for r in links.pagerank(frame).collect()}
    assert found.keys() == wanted.keys()
    assert max(abs(found[v] / wanted[v] - 1) for v in nodes) < 1e-6
    assert links.pagerank(frame.limit(0)).count() == 0


def test_rounds_do_not_move_the_edges(spark):
    edges = spark.createDataFrame([(i, 1 if i % 3 else i) for i in range(3000)], "src long, dst long").distinct()
    by_target = fixed(edges, "dst", "src")
    assert by_target.split.count() == 1
    scores = edges.selectExpr("dst as dst").distinct().selectExpr("dst", "1.0D as score")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_fixed(by_target, scores)
        assert joined.count() == edges.count()
        join = joined._jdf.queryExecution().executedPlan().toString().split("SortMergeJoin")[1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    before_table = join[: join.index("FileScan")]
    assert "Bucketed: true" in join
    assert "Exchange" not in before_table
