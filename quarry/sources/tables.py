"""Loading named Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def as_frame(spark: SparkSession, table) -> DataFrame:
    """Accept either a DataFrame or a Parquet path and return a DataFrame."""
    if isinstance(table, DataFrame):
        return table
    return spark.read.parquet(str(table))


def read_text_lines(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """``(line_id, line)`` of text files: ``line_id`` is the number of lines before, over all files in order.

    With ``header``, each file's first line is left out and not counted.

    The lines are stored as read, each with its file split and its place in the task that read it.
    Places grow by one within a split, so a line's number is its distance from the split's first line
    plus the number of lines in all earlier splits.  Only the splits' sizes are ordered and joined.
    """
    split = ["_file", "_start"]
    lines = cut_lineage(
        spark.read.text(path).select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_place"),
        )
    )
    sizes = lines.groupBy(*split).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_size"))
    heads = F.when(F.col("_start") == 0, 1).otherwise(0) if header else F.lit(0)
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *split,
        (F.col("_first") + heads).alias("_first"),
        F.coalesce(F.sum(F.col("_size") - heads).over(before), F.lit(0)).alias("_before"),
    )
    number = F.col("_place") - F.col("_first") + F.col("_before")
    return lines.join(sizes, split).where("_place >= _first").select(number.alias("line_id"), "line")
