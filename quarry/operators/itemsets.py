"""Frequent itemsets: item and pair counts, PCY, level-wise Apriori and SON.

Baskets are ``(basket_id, items array<bigint>)``.  Supports count baskets
(an itemset is supported by a basket holding all its items); PCY's singleton
counts are the exception and count occurrences, repeats within a basket
included.  Thresholds are double products such as ``ratio * B``.

Every step is a narrow explode plus a hash aggregate with map-side partial
aggregation; the only tables that are ever broadcast are bounded by a
parameter or by the threshold (frequent buckets: at most ``N`` rows;
frequent items: at most ``occurrences / s`` rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.indexing import value_pairs
from quarry.session import cut_lineage


def basket_count(baskets: DataFrame) -> int:
    """``B``, the number of baskets."""
    return baskets.count()


def threshold(baskets: DataFrame, ratio: float) -> float:
    """The support threshold ``s = ratio * B``, a double product."""
    return float(ratio) * float(basket_count(baskets))


def item_occurrences(baskets: DataFrame) -> DataFrame:
    """``(item, n)``: occurrences of each item, repeats within a basket included."""
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))


def frequent_items(baskets: DataFrame, s: float, strict: bool = True) -> DataFrame:
    """Items whose occurrence count exceeds ``s`` (``>`` when strict, else ``>=``)."""
    counts = item_occurrences(baskets)
    keep = F.col("n") > F.lit(s) if strict else F.col("n") >= F.lit(s)
    return counts.where(keep).select("item", "n")


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """``(basket_id, item_a, item_b)`` for every pair ``a < b`` of distinct items of a basket."""
    sorted_items = baskets.select("basket_id", F.array_sort(F.array_distinct("items")).alias("items"))
    first = sorted_items.select("basket_id", "items", F.posexplode("items").alias("pos", "item_a"))
    return first.select(
        "basket_id",
        "item_a",
        F.explode(F.slice("items", F.col("pos") + 2, F.size("items"))).alias("item_b"),
    )


def pair_supports(baskets: DataFrame) -> DataFrame:
    """``(item_a, item_b, support)``: baskets holding each co-occurring pair."""
    return basket_pairs(baskets).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("support"))


def bucket_of(a: int, b: int, n_buckets: int):
    """PCY hash ``(a*i + b*j) mod N`` of the pair columns ``item_a``, ``item_b``.

    Factors and items are reduced first, so no product of 64-bit items overflows.
    """
    n = F.lit(n_buckets)
    first = F.lit(a % n_buckets) * F.pmod(F.col("item_a"), n)
    return F.pmod(first + F.lit(b % n_buckets) * F.pmod(F.col("item_b"), n), n)


def pair_buckets(baskets: DataFrame, a: int, b: int, n_buckets: int, s: float) -> DataFrame:
    """``(bucket, n, frequent)`` for every bucket ``0..N-1``, empty ones included.

    Every pair occurrence in a basket, frequent items or not, adds one.  The
    aggregate key space is ``N``, so the shuffle is tiny whatever the data.
    """
    counts = (
        basket_pairs(baskets)
        .select(bucket_of(a, b, n_buckets).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = baskets.sparkSession
    every = spark.range(0, n_buckets).select(F.col("id").alias("bucket"))
    return (
        every.join(counts, "bucket", "left")
        .select("bucket", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
        .select("bucket", "n", (F.col("n") >= F.lit(s)).alias("frequent"))
    )


def frequent_bucket_rate(buckets: DataFrame, n_buckets: int) -> DataFrame:
    """One row ``rate``: frequent buckets over ``N``, rounded half up to 3 decimals."""
    return buckets.agg(
        F.round(F.sum(F.col("frequent").cast("long")).cast("double") / F.lit(float(n_buckets)), 3).alias("rate")
    )


def candidate_pairs(freq_items: DataFrame, buckets: DataFrame, a: int, b: int, n_buckets: int) -> DataFrame:
    """Pairs of frequent items ``i < j`` whose bucket is frequent, co-occurring or not.

    Pairs of frequent items are enumerated from a dense index (no cross
    join); the frequent-bucket set has at most ``N`` rows and is broadcast.
    """
    pairs = value_pairs(freq_items, "item").select(F.col("a").alias("item_a"), F.col("b").alias("item_b"))
    frequent = buckets.where("frequent").select("bucket")
    return pairs.withColumn("bucket", bucket_of(a, b, n_buckets)).join(
        F.broadcast(frequent), "bucket", "left_semi"
    ).select("item_a", "item_b")


def pruned_pairs(baskets: DataFrame, freq_items: DataFrame, buckets: DataFrame, a: int, b: int, n_buckets: int):
    """Every pair ``i < j`` over the item universe that is not a PCY candidate.

    The universe is every item occurring in some basket.  Output is
    quadratic in the universe, so this is computed only on request.
    """
    universe = baskets.select(F.explode("items").alias("item")).distinct()
    flagged = universe.join(freq_items.select("item", F.lit(True).alias("_f")), "item", "left")
    pairs = value_pairs(universe, "item").select(F.col("a").alias("item_a"), F.col("b").alias("item_b"))
    fa = flagged.select(F.col("item").alias("item_a"), F.col("_f").alias("_fa"))
    fb = flagged.select(F.col("item").alias("item_b"), F.col("_f").alias("_fb"))
    frequent = buckets.where("frequent").select("bucket", F.lit(True).alias("_fbk"))
    scored = (
        pairs.join(fa, "item_a")
        .join(fb, "item_b")
        .withColumn("bucket", bucket_of(a, b, n_buckets))
        .join(F.broadcast(frequent), "bucket", "left")
    )
    is_candidate = F.coalesce(F.col("_fa"), F.lit(False)) & F.coalesce(F.col("_fb"), F.lit(False)) & F.coalesce(
        F.col("_fbk"), F.lit(False)
    )
    return scored.where(~is_candidate).select("item_a", "item_b")


def candidate_supports(baskets: DataFrame, freq_items: DataFrame, buckets: DataFrame, a: int, b: int, n_buckets: int):
    """PCY's second pass: basket supports of in-basket pairs that are candidates.

    Pairs are semi-joined to the frequent items and frequent buckets before
    the aggregate, so only candidate pairs are ever counted.  Both sets are
    bounded by the threshold and broadcast, so the pairs are neither moved nor sorted.
    """
    items = F.broadcast(freq_items.select("item"))
    frequent = F.broadcast(buckets.where("frequent").select("bucket"))
    pairs = (
        basket_pairs(baskets)
        .join(items.withColumnRenamed("item", "item_a"), "item_a", "left_semi")
        .join(items.withColumnRenamed("item", "item_b"), "item_b", "left_semi")
        .withColumn("bucket", bucket_of(a, b, n_buckets))
        .join(frequent, "bucket", "left_semi")
    )
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("support"))


def false_candidates(candidates: DataFrame, supports: DataFrame, s: float) -> DataFrame:
    """Candidates whose support is below ``s``, zero support included."""
    return (
        candidates.join(supports, ["item_a", "item_b"], "left")
        .select("item_a", "item_b", F.coalesce("support", F.lit(0)).cast("long").alias("support"))
        .where(F.col("support") < F.lit(s))
        .select("item_a", "item_b", "support")
    )


def pcy(baskets: DataFrame, a: int, b: int, n_buckets: int, ratio: float, strict: bool = True) -> DataFrame:
    """PCY result ``(items, support)``: frequent items, then frequent candidate pairs.

    ``strict=True`` uses PCY's classic mixed thresholds: a singleton
    needs more than ``s`` occurrences (repeats counted), a pair at least
    ``s`` baskets.  ``strict=False`` uses ``>= s`` baskets throughout.
    """
    s = threshold(baskets, ratio)
    if strict:
        freq = frequent_items(baskets, s, strict=True)
        singles = freq.select(F.array("item").alias("items"), F.col("n").alias("support"))
    else:
        distinct_baskets = baskets.select("basket_id", F.array_distinct("items").alias("items"))
        freq = frequent_items(distinct_baskets, s, strict=False)
        singles = freq.select(F.array("item").alias("items"), F.col("n").alias("support"))
    buckets = pair_buckets(baskets, a, b, n_buckets, s)
    supports = candidate_supports(baskets, freq, buckets, a, b, n_buckets)
    pairs = supports.where(F.col("support") >= F.lit(s))
    pairs = pairs.select(F.array("item_a", "item_b").alias("items"), "support")
    return singles.unionByName(pairs)


# --- Level-wise mining ------------------------------------------------------


def _support_filter(counts: DataFrame, thresholds: DataFrame, by: list[str]) -> DataFrame:
    if not by:
        s = thresholds.first()["s"]
        return counts.where(F.col("support") >= F.lit(s))
    # One threshold row per group, joined on the group key.
    joined = counts.join(F.broadcast(thresholds), by)
    return joined.where(F.col("support") >= F.col("s")).drop("s")


def _places(size: int) -> list[str]:
    return [f"_i{k}" for k in range(size)]


def _restricted(baskets: DataFrame, singles: DataFrame, keys: list[str]) -> DataFrame:
    """``([by,] rest)``: the items of each basket that are in ``singles([by,] item)``, ascending; at least two."""
    known = F.broadcast(singles.groupBy(*keys).agg(F.collect_list("item").alias("_known")))
    joined = baskets.join(known, keys) if keys else baskets.crossJoin(known)
    rest = F.array_sort(F.array_intersect("items", "_known")).alias("rest")
    return cut_lineage(joined.select(*keys, rest).where(F.size("rest") > 1))


def _extended(level: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Itemsets of ``size`` items from those of one less: each takes every item that is left in its basket."""
    longer = level.select(*keys, *_places(size - 1), "rest", F.posexplode("rest").alias("_pos", _places(size)[-1]))
    return longer.select(*keys, *_places(size), F.slice("rest", F.col("_pos") + 2, F.size("rest")).alias("rest"))


def _counted(level: DataFrame, keys: list[str], size: int) -> DataFrame:
    return level.groupBy(*keys, *_places(size)).agg(F.count(F.lit(1)).alias("support"))


def apriori(baskets: DataFrame, ratio: float, by: str | None = None, max_size: int | None = None) -> DataFrame:
    """All itemsets with support ``>= ratio * B`` within each group ``by``.

    Level ``k + 1`` extends each basket's frequent ``k``-itemsets by a larger
    frequent item of the same basket, counts the extensions per group and
    keeps the frequent ones; every frequent ``(k+1)``-set is reached from its
    frequent ``k``-prefix, so no subset check is needed.  Mining stops at the
    first empty level.

    Baskets stay where they are: each level is built anew from their frequent items, and only
    partial counts are shuffled.  Frequent itemsets are broadcast; their number is bounded by the
    ratio and the size of the baskets, whatever the number of baskets.

    Returns ``([by,] items, support)`` with ``items`` sorted ascending.
    """
    keys = [by] if by else []
    base = baskets.select(*keys, F.array_distinct("items").alias("items"))
    thresholds = cut_lineage(base.groupBy(*keys).agg((F.lit(float(ratio)) * F.count(F.lit(1)).cast("double")).alias("s")))
    counts = base.select(*keys, F.explode("items").alias("item")).groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("support"))
    singles = cut_lineage(_support_filter(counts, thresholds, keys))
    out = singles.select(*keys, F.array("item").alias("items"), "support")
    level = _restricted(base, singles, keys)
    size = 1
    level = _extended(level, keys, size)
    while max_size is None or size < max_size:
        size += 1
        level = _extended(level, keys, size)
        frequent = cut_lineage(_support_filter(_counted(level, keys, size), thresholds, keys))
        if frequent.isEmpty():
            break
        out = out.unionByName(frequent.select(*keys, F.array(*_places(size)).alias("items"), "support"))
        known = keys + _places(size)
        level = level.where(F.size("rest") > 0).join(F.broadcast(frequent.select(*known)), known, "left_semi")
    return out


def itemset_supports(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Global support of a downward-closed family of itemsets.

    ``itemsets(items)`` must contain every non-empty subset of each member
    (true of any union of frequent-itemset families).  Counting proceeds
    level by level, extending each basket's family members by a larger item
    of the basket and keeping only extensions that are family members.  As in :func:`apriori`,
    the family is broadcast and only counts are shuffled.
    Returns ``(items, support)``; members that never occur get support 0.
    """
    base = baskets.select(F.array_distinct("items").alias("items"))
    family = cut_lineage(itemsets.select("items").distinct().withColumn("_size", F.size("items")))
    singles = family.where(F.col("_size") == 1).select(F.col("items")[0].alias("item"))
    counts = base.select(F.explode("items").alias("item")).join(F.broadcast(singles), "item", "left_semi").groupBy("item")
    supports = counts.agg(F.count(F.lit(1)).alias("support")).select(F.array("item").alias("items"), "support")
    level = _extended(_restricted(base, singles, []), [], 1)
    for size in range(2, (family.agg(F.max("_size")).first()[0] or 0) + 1):
        members = family.where(F.col("_size") == size).select(*[F.col("items")[k].alias(c) for k, c in enumerate(_places(size))])
        level = _extended(level, [], size).join(F.broadcast(members), _places(size), "left_semi")
        supports = supports.unionByName(_counted(level, [], size).select(F.array(*_places(size)).alias("items"), "support"))
    return family.select("items").join(supports, "items", "left").select(
        "items", F.coalesce("support", F.lit(0)).cast("long").alias("support")
    )


def son_candidates(baskets: DataFrame, ratio: float, chunks: int = 2) -> DataFrame:
    """SON candidates: itemsets frequent in at least one chunk ``basket_id mod chunks``."""
    chunked = baskets.withColumn("chunk", F.pmod(F.col("basket_id"), F.lit(chunks)))
    local = apriori(chunked, ratio, by="chunk")
    return local.select("items").distinct()


def son(baskets: DataFrame, ratio: float, chunks: int = 2) -> DataFrame:
    """SON result with the candidate flag: ``(items, support, frequent)``."""
    candidates = cut_lineage(son_candidates(baskets, ratio, chunks))
    supports = itemset_supports(baskets, candidates)
    s = threshold(baskets, ratio)
    return supports.select("items", "support", (F.col("support") >= F.lit(s)).alias("frequent"))


def frequent_itemsets(baskets: DataFrame, ratio: float, method: str = "son", chunks: int = 2) -> DataFrame:
    """All itemsets with support ``>= ratio * B``: ``(items, size, support)``.

    ``method='son'`` mines each chunk, then counts the candidates over all
    baskets.  ``method='fpgrowth'`` uses MLlib's parallel FP-growth, which
    applies the same double-precision threshold; both must agree.
    """
    if method == "son":
        found = son(baskets, ratio, chunks).where("frequent").select("items", "support")
    elif method == "fpgrowth":
        from pyspark.ml.fpm import FPGrowth

        data = baskets.select(F.array_distinct("items").alias("items"))
        model = FPGrowth(itemsCol="items", minSupport=float(ratio), minConfidence=1.0).fit(data)
        found = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("support"))
    else:
        raise ValueError(f"unknown method {method!r}")
    return found.select("items", F.size("items").alias("size"), F.col("support").cast("long").alias("support"))


def association_rules(itemsets: DataFrame, n_baskets: int, confidence: float) -> DataFrame:
    """Rules "baskets with ``antecedent`` also hold ``consequent``" with at least ``confidence``.

    ``itemsets(items, support)`` holds every frequent itemset, so also all subsets of each.  Taking one
    item out of an itemset gives a rule; its measures need the supports of what is left and of the item
    alone, both of them rows of the same table.  Returns ``(antecedent, consequent, support,
    confidence, lift)``.
    """
    known = itemsets.select("items", "support")
    rules = known.where(F.size("items") > 1).select(
        F.explode("items").alias("consequent"), "items", "support"
    ).select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support")
    parts = known.select(F.col("items").alias("antecedent"), F.col("support").alias("_left"))
    singles = known.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("support").alias("_right"))
    share = F.col("support") / F.col("_left")
    return (
        rules.join(parts, "antecedent")
        .where(share >= confidence)
        .join(singles, "consequent")
        .select(
            "antecedent", "consequent", "support", share.alias("confidence"),
            (share / (F.col("_right") / F.lit(float(n_baskets)))).alias("lift"),
        )
    )


def differing_itemsets(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(items, left, right)``: itemsets that two results don't both have with the same support."""
    a = left.select("items", F.col("support").alias("left"))
    b = right.select("items", F.col("support").alias("right"))
    return a.join(b, "items", "full").where(~F.col("left").eqNullSafe(F.col("right")))
