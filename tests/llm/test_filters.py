"""The filter audit equals a replay of every order, document by document."""

import re
from itertools import permutations

from quarry.llm.filters import filter_interactions


def replayed(docs, labels):
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    fails = []
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        f = set()
        f |= {"A"} if len(words) < 200 else set()
        f |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        f |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        f |= {"D"} if re.search("[#$%&*|]", text) else set()
        if i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs):
            f.add("E")
        fails.append((i, source or "", f))
    rows = set()
    for part in {p for _, p, _ in fails}:
        here = [(i, f) for i, p, f in fails if p == part]
        runs = {}
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                runs[order, step, name] = (gone, left)
        for (order, step, name), (gone, left) in runs.items():
            rows.add(
                (
                    part, "".join(order), step, len(left), len(gone), sum(name in f for _, f in here) - len(gone),
                    sum(f == {name} for _, f in here), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                    sum(len(g) for (_, _, n), (g, _) in runs.items() if n == name),
                )
            )
    return rows


def test_report_equals_replay(spark):
    long = " ".join(f"word{i}" for i in range(210))
    docs = [
        (1, long, "a"), (2, long, "a"), (3, long, "b"), (4, long + " #", "a"), (5, "same " * 300, "a"), (6, "SHOUT", "b"),
        (7, None, "b"), (8, "", None), (9, "\t\n ", ""), (10, "é" * 400, "b"), (None, long, "b"), (11, long.upper(), "a"),
        (12, long.upper(), "b"), (12, long.upper(), "b"), (0, "SHOUT", "c"),
    ]
    labels = [(1, 1, 0), (2, 1, None), (4, 0, 1), (5, None, 1), (6, 0, 1), (6, 1, 0), (None, 1, 1), (99, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 as part", "2 as mask", "3 as n")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").selectExpr("*", "'x' as text", "'y' as part")
    found = [tuple(r) for r in filter_interactions(table, marks).collect()]
    assert len(found) == 4 * 600
    assert set(found) == replayed(docs, labels)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(docs, labels).count() == 0
    one = spark.createDataFrame([(1, None, None)], docs.schema)
    assert {(r["part"], r["good_lost"]) for r in filter_interactions(one, labels).collect()} == {("", 0)}
