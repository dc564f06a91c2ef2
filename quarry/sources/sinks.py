"""Text sinks: write job outputs as directories of ordered part files.

Each writer sorts with a range-partitioned ``orderBy`` so the part files,
read in name order, give one globally ordered text; no result passes
through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _write_lines(df: DataFrame, line, path: str, *order) -> None:
    (
        df.select(*order, line.alias("value"))
        .orderBy(*order)
        .select("value")
        .write.mode("overwrite")
        .text(path)
    )


def write_group_averages(df: DataFrame, path: str) -> None:
    """``label TAB n TAB mean``, sorted by label."""
    line = F.concat_ws("\t", "label", F.col("n").cast("string"), F.col("mean").cast("string"))
    _write_lines(df, line, path, "label")


def itemset_text(items_col: str = "items"):
    """``7`` for a singleton, ``(1,2,3)`` for a larger itemset."""
    joined = F.array_join(F.transform(items_col, lambda x: x.cast("string")), ",")
    return F.when(F.size(items_col) == 1, joined).otherwise(F.concat(F.lit("("), joined, F.lit(")")))


def write_itemsets(df: DataFrame, path: str, items_col: str = "items") -> None:
    """One itemset per line, ordered by size and then numerically."""
    out = df.select(
        F.size(items_col).alias("_size"), F.col(items_col).alias("_items"), itemset_text(items_col).alias("_line")
    )
    out.orderBy("_size", "_items").select(F.col("_line").alias("value")).write.mode("overwrite").text(path)


def write_pairs(df: DataFrame, path: str) -> None:
    """``(i,j)`` per line, ordered numerically."""
    line = F.format_string("(%d,%d)", "item_a", "item_b")
    _write_lines(df, line, path, "item_a", "item_b")


def write_scores(df: DataFrame, path: str) -> None:
    """``node,score`` with 5 decimals, by node."""
    line = F.format_string("%d,%.5f", "node", F.bround("score", 5))
    _write_lines(df, line, path, "node")


def write_communities(df: DataFrame, path: str) -> None:
    """One line of sorted members per community, in community order: ``1, 2, 3``."""
    grouped = df.groupBy("community").agg(F.sort_array(F.collect_list("node")).alias("members"))
    line = F.array_join(F.transform("members", lambda x: x.cast("string")), ", ")
    _write_lines(grouped, line, path, "community")


def write_assignments(df: DataFrame, path: str) -> None:
    """Coordinates followed by the cluster id, in point_id order."""
    coords = F.array_join(F.transform("coords", lambda x: x.cast("string")), ",")
    line = F.concat_ws(",", coords, F.coalesce(F.col("cluster").cast("string"), F.lit("")))
    _write_lines(df, line, path, "point_id")


def write_vectors(df: DataFrame, path: str, key: str, vec: str) -> None:
    """``key,v1,v2,...`` per row, ordered by key."""
    line = F.concat_ws(",", F.col(key).cast("string"), F.array_join(F.transform(vec, lambda x: x.cast("string")), ","))
    _write_lines(df, line, path, key)


def write_rmse_history(df: DataFrame, path: str) -> None:
    """One RMSE per line, to 4 decimals, in iteration order."""
    line = F.format_string("%.4f", F.bround("rmse", 4))
    _write_lines(df, line, path, "iteration")


def write_number(spark, value: float, path: str, fmt: str = "%.3f") -> None:
    """A single formatted number as a one-line text output."""
    spark.createDataFrame([(fmt % value,)], "value string").coalesce(1).write.mode("overwrite").text(path)
