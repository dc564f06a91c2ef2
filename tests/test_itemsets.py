"""Frequent itemsets: worked examples and agreement with brute force."""

import itertools
import random

from pyspark.sql import functions as F

from quarry.operators import itemsets as its

BASKETS = [[1, 2, 3], [1, 2, 3], [1, 2, 4], [1, 3, 5], [2, 3, 4], [1, 2, 3, 6]]


def _baskets(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "basket_id long, items array<long>")


def _itemsets(df):
    return {tuple(r["items"]): r["support"] for r in df.collect()}


def brute_force(rows, ratio):
    s = ratio * len(rows)
    counts = {}
    for basket in rows:
        items = sorted(set(basket))
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] = counts.get(combo, 0) + 1
    return {c: n for c, n in counts.items() if n >= s}


def test_frequent_itemsets_example(spark):
    want = {(1,): 5, (2,): 5, (3,): 5, (4,): 2, (1, 2): 4, (1, 3): 4, (2, 3): 4, (2, 4): 2, (1, 2, 3): 3}
    for method in ("son", "fpgrowth"):
        assert _itemsets(its.frequent_itemsets(_baskets(spark, BASKETS), 0.3, method=method)) == want


def test_bucket_counts_and_rate(spark):
    b = _baskets(spark, BASKETS)
    s = 2.0
    buckets = its.pair_buckets(b, 1, 1, 7, s)
    assert [r["n"] for r in buckets.orderBy("bucket").collect()] == [2, 2, 1, 4, 4, 5, 3]
    assert its.frequent_bucket_rate(buckets, 7).first()["rate"] == 0.857


def test_pcy_example_loses_item_four(spark):
    b = _baskets(spark, BASKETS)
    got = _itemsets(its.pcy(b, 1, 1, 7, 2 / 6))
    assert set(got) == {(1,), (2,), (3,), (1, 2), (1, 3), (2, 3)}


def test_pcy_candidates_pruned_and_false(spark):
    rows = [[1, 2]] * 3 + [[3, 4]] * 3 + [[1, 3]]
    b = _baskets(spark, rows)
    s = 2.0
    freq = its.frequent_items(b, s)
    buckets = its.pair_buckets(b, 1, 1, 3, s)
    assert [r["n"] for r in buckets.orderBy("bucket").collect()] == [3, 4, 0]
    cands = {(r["item_a"], r["item_b"]) for r in its.candidate_pairs(freq, buckets, 1, 1, 3).collect()}
    pruned = {(r["item_a"], r["item_b"]) for r in its.pruned_pairs(b, freq, buckets, 1, 1, 3).collect()}
    assert pruned == {(1, 4), (2, 3)}
    assert cands | pruned == set(itertools.combinations([1, 2, 3, 4], 2))
    supports = its.candidate_supports(b, freq, buckets, 1, 1, 3)
    false = {(r["item_a"], r["item_b"]): r["support"] for r in its.false_candidates(
        its.candidate_pairs(freq, buckets, 1, 1, 3), supports, s).collect()}
    assert false == {(1, 3): 1, (2, 4): 0}


def test_son_apriori_fpgrowth_match_brute_force(spark):
    rng = random.Random(5)
    rows = [[rng.choice(range(1, 9)) for _ in range(rng.randint(1, 6))] for _ in range(80)]
    want = brute_force(rows, 0.15)
    b = _baskets(spark, rows)
    assert _itemsets(its.frequent_itemsets(b, 0.15, method="son", chunks=3)) == want
    assert _itemsets(its.frequent_itemsets(b, 0.15, method="fpgrowth")) == want
    assert _itemsets(its.apriori(b, 0.15)) == want


def test_apriori_by_group_uses_group_threshold(spark):
    rows = [[1, 2]] * 3 + [[3]] * 1 + [[1]] * 2 + [[3, 4]] * 2
    b = _baskets(spark, rows).withColumn("g", F.when(F.col("basket_id") < 4, 0).otherwise(1))
    got = {(r["g"], tuple(r["items"])): r["support"] for r in its.apriori(b, 0.5, by="g").collect()}
    assert got == {(0, (1,)): 3, (0, (2,)): 3, (0, (1, 2)): 3, (1, (1,)): 2, (1, (3,)): 2, (1, (4,)): 2, (1, (3, 4)): 2}


def test_buckets_of_large_items_do_not_overflow(spark):
    a, b, n = 911, 3571, 10007
    items = [(9 * 10**17, 9 * 10**18), (5, 2**63 - 1)]
    rows = spark.createDataFrame(items, "item_a long, item_b long").select(its.bucket_of(a, b, n).alias("k")).collect()
    assert [r["k"] for r in rows] == [(a * i + b * j) % n for i, j in items]


def test_pairs_are_counted_without_moving_or_sorting_them(spark):
    baskets = spark.createDataFrame([(1, [1, 2, 3]), (2, [1, 2]), (3, [2, 1, 9])], "basket_id long, items array<long>")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        freq = its.frequent_items(baskets, 2.0)
        found = its.candidate_supports(baskets, freq, its.pair_buckets(baskets, 1, 1, 3, 2.0), 1, 1, 3)
        # The one merge join left belongs to the table of all buckets.
        plan = found._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]
        assert plan.count("SortMergeJoin") == 1
        assert [tuple(r) for r in found.collect()] == [(1, 2, 3)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_levels_are_mined_without_moving_baskets(spark):
    rng = random.Random(8)
    rows = [rng.sample(range(1, 15), rng.randint(1, 7)) for _ in range(60)]
    # Two baskets may carry the same id; each still counts by itself.
    baskets = spark.createDataFrame([(i // 2, r) for i, r in enumerate(rows)], "basket_id long, items array<long>")
    want = brute_force(rows, 0.1)
    found = its.apriori(baskets, 0.1)
    assert _itemsets(found) == want
    supports = its.itemset_supports(baskets, found)
    assert _itemsets(supports) == want
