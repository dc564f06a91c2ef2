"""How text filters overlap: what each one removes, in every order they could run in.

Every document gets a mask of the filters it fails, and documents are counted per part and mask.
A walk through all subsets of the filters in Gray code order then toggles one filter at a time.
Each mask keeps a counter of the active filters that it fails, and only the masks whose counter
leaves or reaches zero change the number of survivors.  The survivors of all subsets answer every
question about orders: what a step removes is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("docs", "good", "toxic")
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_filters(text: Column) -> Column:
    """A mask of the filters that a text fails by itself.

    Bit 0 (A): fewer than 200 words.  Bit 1 (B): under half of the words differ.  Bit 2 (C): over 2 %
    of the characters are capitals.  Bit 3 (D): a sign of markup.
    """
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    other = F.when(100 * capitals > 2 * F.char_length(text), 4).otherwise(0) + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)
    # The one-element array binds the words, so that the text is split once.
    return F.element_at(
        F.transform(
            F.array(words),
            lambda w: F.when(F.size(w) < 200, 1).otherwise(0) + F.when(2 * F.size(F.array_distinct(w)) < F.size(w), 2).otherwise(0),
        ),
        1,
    ) + other


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask``, ``docs``, ``good`` and ``toxic``: documents by source and failed filters.

    Bits 0 to 3 of ``mask`` are those of :func:`failed_filters`.  Bit 4 (E) is set when the same
    text stands under a smaller ``doc_id``; a null id is smaller than none and has none below it.
    Null texts count as empty, null sources as an empty string.  A document counts as good or toxic
    if any of its rows in ``labels`` says so.  Repeated rows of ``docs`` count each time.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("_text")).select(
        "doc_id", "part", F.sha2("_text", 256).alias("text_id"), failed_filters(F.col("_text")).alias("mask")
    )
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    kind = ["part", "mask", "good", "toxic"]
    marked = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    counted = marked.groupBy("doc_id", "text_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    # Copies are summed per text and kind before they meet, so a text with many copies stays a few rows.
    copies = counted.groupBy("text_id", *kind).agg(
        F.sum("n").alias("n"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("nameless"),
    )
    lowest = F.min("first.doc_id").over(Window.partitionBy("text_id"))
    original = F.col("nameless") + F.when(F.col("first.doc_id") == lowest, F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct("mask", F.col("original").alias("n")),
        F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("original")).alias("n")),
    )
    cells = copies.withColumn("original", original).select("part", "good", "toxic", F.explode(split).alias("cell"))
    n = F.col("cell.n")
    return cells.groupBy("part", "cell.mask").agg(
        F.sum(n).alias("docs"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic")
    )


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under every subset of filters, from counts by failed filters.

    Both arrays have the axes part, mask and count; in the result the mask names the active filters.
    """
    masks = np.arange(cells.shape[1])
    failed = np.zeros(len(masks), int)  # Active filters that each mask fails.
    left = cells.sum(axis=1)
    states = np.empty_like(cells)
    states[:, 0] = left
    subset = 0
    for step in range(1, len(masks)):
        toggled = step & -step  # The one bit in which neighbours in Gray code differ.
        subset ^= toggled
        fails = masks & toggled > 0
        if subset & toggled:
            left = left - cells[:, fails & (failed == 0)].sum(axis=1)
            failed[fails] += 1
        else:
            failed[fails] -= 1
            left = left + cells[:, fails & (failed == 0)].sum(axis=1)
        states[:, subset] = left
    return states


def order_report(counts: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step, from counts as of :func:`failure_counts`.

    ``names`` has a letter for each bit of ``mask``, lowest first.  ``kept`` and ``removed`` count
    documents after and at the step, ``redundant`` those that fail its filter but went earlier,
    ``unique_fails`` those that fail no other, ``good_lost`` and ``toxic_lost`` labelled ones removed
    at the step; ``shapley`` sums what the filter removes over all orders.
    """
    n_masks = 2 ** len(names)
    orders = ["".join(order) for order in permutations(names)]
    bits = np.array([[1 << names.index(name) for name in order] for order in orders])
    after = np.cumsum(bits, axis=1)
    before = after - bits

    def reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, found in zip(batch["part"], batch["cells"]):
                cells = np.zeros((1, n_masks, len(COUNTS)), np.int64)
                for cell in found:
                    cells[0, cell["mask"]] = [cell[c] for c in COUNTS]
                left = survivors(cells)[0]
                gone = left[before] - left[after]
                docs, removed = left[:, 0], gone[:, :, 0]
                shapley = {bit: removed[bits == bit].sum() for bit in bits[0]}
                yield pd.DataFrame(
                    {
                        "part": part,
                        "filter_order": np.repeat(orders, len(names)),
                        "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
                        "kept": docs[after].ravel(),
                        "removed": removed.ravel(),
                        "redundant": (docs[0] - docs[bits] - removed).ravel(),
                        "unique_fails": (docs[n_masks - 1 - bits] - docs[n_masks - 1]).ravel(),
                        "good_lost": gone[:, :, 1].ravel(),
                        "toxic_lost": gone[:, :, 2].ravel(),
                        "shapley": [shapley[bit] for bit in bits.ravel()],
                    }
                )

    # At most one cell for each mask, so a part is a short row.
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells"))
    return cells.mapInPandas(reports, REPORT)


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`order_report` of the five filters A to E over ``docs``; no rows for an empty table."""
    return order_report(failure_counts(docs, labels), "ABCDE")
