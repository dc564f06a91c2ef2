"""Incremental jobs: per-label averages, item counts, distinct voters, latest cells, daily counts.

Each ``start_*`` function takes a streaming DataFrame of the raw input, an
output folder and a checkpoint folder, and starts a query whose running
aggregate lives in the checkpoint (``outputMode('update')``); each
micro-batch's changed keys are merged into the keyed table under
``<output>/table``.  Restarting with the same folders resumes from the
checkpoint without losing or double-counting rows.  ``current_*``
functions read the table's latest state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import STRICT, ascii_integer, clean_label
from quarry.sources.baskets import read_baskets
from quarry.sources.menu import read_keyed_values
from quarry.sources.ratings import read_ratings
from quarry.sources.votes import read_edges
from quarry.streaming import keyed_table

MENU_AVERAGE_SCHEMA = "label string, n long, total long"
ITEM_COUNT_SCHEMA = "item long, n long"
VOTER_COUNT_SCHEMA = "candidate long, voters long"
CELL_SCHEMA = "user_id long, movie_id long, rating double, line_id long"
DAILY_SCHEMA = "movie_id long, day date, n long"


def file_stream(spark: SparkSession, folder: str, schema, pattern: str | None = None, files_per_batch: int | None = None):
    """A Parquet file stream over ``folder`` (optionally only files matching ``pattern``)."""
    reader = spark.readStream.format("parquet").schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def _start(agg: DataFrame, output_dir: str, checkpoint: str, keys: list[str], schema: str, name: str,
           available_now: bool, side=None) -> StreamingQuery:
    table = f"{output_dir}/table"

    def each_batch(updates: DataFrame, batch_id: int) -> None:
        keyed_table.merge(updates, batch_id, table, keys, schema)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def start_menu_average(lines: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Strict per-label count and page-count sum of valid rows, kept current."""
    rows = read_keyed_values(lines).rows
    cleaned = rows.select(clean_label(F.col("label"), STRICT).alias("label"), ascii_integer("value").alias("v"))
    kept = cleaned.where((F.length("label") > 0) & F.col("v").isNotNull())
    agg = kept.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.sum("v").cast("long").alias("total"))
    return _start(agg, output_dir, checkpoint, ["label"], MENU_AVERAGE_SCHEMA, "menu_average", available_now)


def current_menu_average(spark: SparkSession, output_dir: str) -> DataFrame:
    t = keyed_table.latest(spark, f"{output_dir}/table", MENU_AVERAGE_SCHEMA)
    return t.select("label", "n", (F.col("total") / F.col("n")).cast("double").alias("mean"))


def start_item_counts(lines: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Item occurrence counts, repeats within a line included, kept current."""
    baskets = read_baskets(lines).rows
    agg = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return _start(agg, output_dir, checkpoint, ["item"], ITEM_COUNT_SCHEMA, "item_counts", available_now)


def current_item_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return keyed_table.latest(spark, f"{output_dir}/table", ITEM_COUNT_SCHEMA)


def start_candidate_voters(lines: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True):
    """Distinct voters per candidate; seen edges are deduplicated in checkpointed state."""
    edges = read_edges(lines).rows.select("src", "dst").dropDuplicates(["src", "dst"])
    agg = edges.groupBy(F.col("dst").alias("candidate")).agg(F.count(F.lit(1)).alias("voters"))
    return _start(agg, output_dir, checkpoint, ["candidate"], VOTER_COUNT_SCHEMA, "candidate_voters", available_now)


def current_candidate_voters(spark: SparkSession, output_dir: str) -> DataFrame:
    return keyed_table.latest(spark, f"{output_dir}/table", VOTER_COUNT_SCHEMA)


def start_latest_cells(ratings: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True):
    """Upsert of the latest line per (user, movie); unusable rows go to ``<output>/set_aside``."""
    parsed = read_ratings(ratings)
    agg = parsed.rows.groupBy("user_id", "movie_id").agg(F.max(F.struct("line_id", "rating")).alias("_last"))
    agg = agg.select("user_id", "movie_id", F.col("_last.rating").alias("rating"), F.col("_last.line_id").alias("line_id"))
    side = (
        parsed.rejected.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}-set-aside")
        .option("path", f"{output_dir}/set_aside")
    )
    side = side.trigger(availableNow=True) if available_now else side.trigger(processingTime="5 seconds")
    side_query = side.start()
    main = _start(agg, output_dir, checkpoint, ["user_id", "movie_id"], CELL_SCHEMA, "latest_cells", available_now)
    main.set_aside = side_query
    return main


def current_latest_cells(spark: SparkSession, output_dir: str) -> DataFrame:
    return keyed_table.latest(spark, f"{output_dir}/table", CELL_SCHEMA)


def start_daily_movie_ratings(ratings: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True,
                              lateness: str | None = None):
    """Rows per movie and UTC day of ``rated_at``; late rows update past days.

    Without ``lateness`` every day stays open, so a row counts however late
    it arrives; state holds one counter per (movie, day).  With a lateness
    such as ``'31 days'`` a watermark bounds the state, and rows later than
    that are dropped by design.
    """
    rows = ratings.where(F.col("rated_at").isNotNull())
    if lateness:
        rows = rows.withWatermark("rated_at", lateness)
    day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(86_400_000_000)).cast("int"))
    agg = rows.groupBy("movie_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return _start(agg, output_dir, checkpoint, ["movie_id", "day"], DAILY_SCHEMA, "daily_movie_ratings", available_now)


def current_daily_movie_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    return keyed_table.latest(spark, f"{output_dir}/table", DAILY_SCHEMA)
