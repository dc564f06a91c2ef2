"""Large tables that a loop joins again and again with small, changing ones.

The large table is dealt into buckets by the join key once, so each round moves only the small
table.  A key with so many rows that its bucket would hold up the others is split over several
buckets, and its row of the small table is copied to each of them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import bucketed, cut_lineage


#: Small tables up to this size are sent whole to every task that joins them.
SENT_BYTES = 8 << 20


class Fixed(NamedTuple):
    """A bucketed table; if some keys are split, its column ``_part`` says which part a row belongs to."""

    rows: DataFrame
    key: str
    # The number of parts of each split key: fewer than two keys for each bucket.
    split: DataFrame | None


def fixed(df: DataFrame, key: str, spread_by: str) -> Fixed:
    """Deal ``df`` out by ``key``; rows of a frequent key are spread by a hash of ``spread_by``."""
    spark = df.sparkSession
    bucket = df.count() / int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > bucket / 2) & F.col(key).isNotNull())
    parts = [(r[key], int(2 * r["n"] / bucket) + 1) for r in counts.collect()]
    if not parts:
        return Fixed(bucketed(df, key), key, None)
    split = F.broadcast(spark.createDataFrame(parts, f"{key} long, _parts int"))
    part = F.pmod(F.xxhash64(spread_by), F.coalesce("_parts", F.lit(1))).cast("int")
    rows = df.join(split, key, "left").select(*df.columns, part.alias("_part"))
    return Fixed(bucketed(rows, key, "_part"), key, split)


def join_fixed(table: Fixed, small: DataFrame) -> DataFrame:
    """Inner join of ``table`` with ``small`` on the key, moving only ``small``."""
    if table.split is None:
        return table.rows.join(small, table.key)
    parts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    copies = small.join(table.split, table.key, "left").select(*small.columns, F.explode(parts).alias("_part"))
    return table.rows.join(copies, [table.key, "_part"]).drop("_part")


def join_for_sums(own: Fixed, other: Fixed, small: DataFrame, size: int, width: float = 1.0) -> DataFrame:
    """Inner join with ``small`` on ``other.key``, for sums by ``own.key``.

    ``own`` and ``other`` are the same table, dealt out by either key.  If ``small``, of ``size`` bytes,
    can be sent to every task, the rows of each sum already lie together, so partial sums don't move.
    Otherwise either partial sums or the joined rows must move.  The sums are ``width`` times as wide as
    the rows; where they would take more space, the rows are brought together first.
    """
    if size <= SENT_BYTES:
        return own.rows.join(F.broadcast(small), other.key).drop("_part")
    joined = join_fixed(other, small)
    if width <= 1:
        return joined
    # A sum has a part in each bucket of the other key that holds some of its rows.
    buckets = int(small.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.xxhash64(own.key, F.pmod(F.hash(other.key), F.lit(buckets)))
    parts, rows = other.rows.agg(F.approx_count_distinct(place), F.count(place)).first()
    if width * parts <= rows:
        return joined
    if own.split is None:
        return joined.repartition(own.key)
    # Rows of a frequent key go to several tasks, which send on one partial sum each.
    part = F.pmod(F.xxhash64(other.key), F.coalesce("_parts", F.lit(1)))
    return joined.join(own.split, own.key, "left").repartition(own.key, part).drop("_parts")


#: Rows that one block holds at most, on average.
BLOCK_ROWS = 4_000_000


class Blocks(NamedTuple):
    """A table of ``(key, other)`` pairs in few blocks, each with all rows of its keys.

    A key that would fill half a block is spread over all of them.
    """

    # Has a column ``_block`` and is dealt out by it.
    rows: DataFrame
    key: str
    other: str
    # The blocks that hold each value of ``other``: ``(other, _block)``.
    wanted: Fixed
    count: int


def blocks(df: DataFrame, key: str, other: str) -> Blocks:
    """Deal ``df`` into blocks by ``key``, for joins on ``other`` that are summed by ``key``."""
    spark = df.sparkSession
    rows = df.count()
    count = max(spark.sparkContext.defaultParallelism, -(-rows // BLOCK_ROWS))
    often = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows / count / 2)
    often = F.broadcast(cut_lineage(often.select(key, F.lit(True).alias("_often"))))
    # Numbers that Spark's hash deals to different tasks, so that no task gets two blocks.
    task = F.pmod(F.hash("id"), F.lit(count))
    names = [r["id"] for r in spark.range(40 * count).groupBy(task).agg(F.min("id").alias("id")).collect()]
    place = F.when(F.col("_often"), F.xxhash64(key, other)).otherwise(F.xxhash64(key))
    block = F.get(F.lit(names), F.pmod(place, F.lit(len(names))).cast("int")).cast("long")
    dealt = bucketed(df.join(often, key, "left").select(*df.columns, block.alias("_block")), "_block", count=count)
    return Blocks(dealt, key, other, fixed(dealt.select(other, "_block").distinct(), other, "_block"), count)


def join_blocks(table: Blocks, small: DataFrame, size: int) -> DataFrame:
    """Inner join of ``table`` with ``small``, of ``size`` bytes, on ``table.other``, for sums by ``table.key``.

    The table stays in place.  A row of ``small`` is copied once to each block that holds its value,
    however many rows it meets there, and each sum has one part, or one in each block for a frequent key.
    """
    if size <= SENT_BYTES:
        return table.rows.join(F.broadcast(small), table.other)
    copies = join_fixed(table.wanted, small).repartition(table.count, "_block")
    return table.rows.join(copies, ["_block", table.other])
