"""Bounded-error summaries: heavy hitters, sampled pairs, approximate distinct counts and medians."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.itemsets import basket_pairs
from quarry.session import cut_lineage


def _misra_gries_partitions(capacity: int):
    """A ``mapInPandas`` function keeping at most ``capacity`` counters per task.

    Batches are folded into the summary with their value counts; when more
    than ``capacity`` counters remain, the ``(capacity + 1)``-th largest
    count is subtracted from all and non-positive counters are dropped.  Each
    item's count is then under-estimated by at most ``n / (capacity + 1)``
    for the ``n`` occurrences the task saw.
    """

    def summarize(batches):
        import pandas as pd

        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["item"].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        if len(counters):
            yield pd.DataFrame({"item": counters.index.astype("int64"), "n": counters.values.astype("int64")})

    return summarize


def heavy_hitters(baskets: DataFrame, share: float = 0.01, tolerance: float = 0.001) -> DataFrame:
    """Items with at least ``share`` of all occurrences, counted within ``tolerance * T``.

    Each task keeps a Misra-Gries summary of ``ceil(2 / tolerance)``
    counters; summaries are added per item, so every estimate is low by at
    most ``T * tolerance / 2``.  Items whose estimate reaches
    ``(share - tolerance / 2) * T`` are reported, which includes every item
    at ``share`` or above and, while ``tolerance < share / 5``, none below
    ``share - tolerance``.  Memory per task is bounded by the counter count.
    """
    capacity = int(math.ceil(2.0 / tolerance))
    occurrences = baskets.select(F.explode("items").alias("item"))
    total = occurrences.count()
    summaries = occurrences.mapInPandas(_misra_gries_partitions(capacity), "item long, n long")
    merged = summaries.groupBy("item").agg(F.sum("n").alias("n"))
    cut = F.lit((share - tolerance / 2.0) * float(total))
    return merged.where(F.col("n") >= cut).select("item", F.col("n").cast("long"))


def sampled_frequent_pairs(
    baskets: DataFrame,
    ratio: float,
    fraction: float = 0.5,
    errors: float = 4.0,
    seed: int = 7,
) -> DataFrame:
    """Frequent pairs found on a basket sample, with supports verified on all baskets.

    ``fraction`` of the baskets are sampled, whatever the table's size.  A pair becomes a
    candidate when its count in the sample is at most ``errors`` standard errors below what a
    support of ``1.1 * s`` leads to expect; one pass over all baskets then counts the candidates
    alone.  So every reported support is exact, no pair below ``s`` is reported, and a pair at
    ``1.1 * s`` or above is missed in fewer than 1 of 10,000 cases.
    """
    s = float(ratio) * float(baskets.count())
    expected = 1.1 * s * fraction
    least = max(1.0, expected - errors * (expected * (1 - fraction)) ** 0.5)
    sample = baskets.sample(False, fraction, seed)
    sample_support = basket_pairs(sample).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("k"))
    candidates = cut_lineage(sample_support.where(F.col("k") >= F.lit(least)).select("item_a", "item_b"))
    exact = (
        basket_pairs(baskets)
        .join(candidates, ["item_a", "item_b"], "left_semi")
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("support"))
    )
    return exact.where(F.col("support") >= F.lit(s)).select(
        "item_a", "item_b", F.col("support").cast("double").alias("support")
    )


def approx_distinct(df: DataFrame, key: str, col: str, lg_k: int = 14, out: str = "distinct") -> DataFrame:
    """Estimate of distinct ``col`` values per ``key`` by a HyperLogLog sketch with ``2**lg_k`` slots.

    The sketch counts small groups almost exactly and large ones to about ``1 / sqrt(2**lg_k)``.
    """
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(lg_k))).cast("double").alias(out))


def approx_median(df: DataFrame, key: str, col: str, accuracy: int = 10000) -> DataFrame:
    """Exact row count and an approximate median of ``col`` per ``key``.

    ``percentile_approx`` returns a value of the column whose rank is within
    ``n / accuracy`` of the middle.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col, 0.5, accuracy).cast("double").alias("median"),
    )
