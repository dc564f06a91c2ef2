"""Streaming jobs run over whole tables: each query streams its input to completion.

The query functions start the incremental job on a fresh output and
checkpoint folder under the session's shared checkpoint folder, process
everything available, and return the keyed table's final state, which
equals the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import baskets, menu, ratings, votes
from quarry.session import is_folder, new_run_folder
from quarry.sources.tables import table_path
from quarry.streaming import jobs


def _drain(spark: SparkSession, root: str, table: str, start, current, **kwargs) -> DataFrame:
    path = table_path(root, table)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        stream = jobs.file_stream(spark, path, schema)
    else:  # A stream reads folders only: list the parent, and take this file.
        stream = jobs.file_stream(spark, root, schema, pattern=f"{table}.parquet")
    run = new_run_folder(spark, f"stream-{table}")
    query = start(stream, f"{run}/out", f"{run}/checkpoint", available_now=True, **kwargs)
    query.awaitTermination()
    side = getattr(query, "set_aside", None)
    if side is not None:
        side.awaitTermination()
    return current(spark, f"{run}/out")


def streaming_menu_event_average(spark: SparkSession, root: str) -> DataFrame:
    """Strict per-label count and mean page count, maintained as menu lines stream in."""
    return _drain(spark, root, "menu_lines", jobs.start_menu_average, jobs.current_menu_average)


def streaming_basket_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Item occurrence counts maintained as basket lines stream in."""
    return _drain(spark, root, "basket_lines", jobs.start_item_counts, jobs.current_item_counts)


def streaming_candidate_voters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct voters per candidate maintained as vote lines stream in."""
    return _drain(spark, root, "vote_lines", jobs.start_candidate_voters, jobs.current_candidate_voters)


def streaming_latest_rating_cells(spark: SparkSession, root: str) -> DataFrame:
    """Latest rating per (user, movie) upserted as rating rows stream in."""
    return _drain(spark, root, "ratings", jobs.start_latest_cells, jobs.current_latest_cells)


def streaming_daily_movie_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rows per movie and UTC day, with late rows updating past days."""
    return _drain(spark, root, "ratings", jobs.start_daily_movie_ratings, jobs.current_daily_movie_ratings)


# --- Reference SQL (DuckDB): the batch results the streams must reach -------

STREAMING_MENU_EVENT_AVERAGE_SQL = menu.MENU_EVENT_AVERAGE_VALID_SQL
STREAMING_BASKET_ITEM_COUNTS_SQL = baskets.BASKET_ITEM_COUNTS_SQL
STREAMING_CANDIDATE_VOTERS_SQL = (
    votes._EDGES_CTE + "\nSELECT dst AS candidate, count(*)::BIGINT AS voters FROM de GROUP BY dst"
)
STREAMING_LATEST_RATING_CELLS_SQL = ratings.RATING_LATEST_CELLS_SQL
STREAMING_DAILY_MOVIE_RATINGS_SQL = """
SELECT movie_id, CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*)::BIGINT AS n
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1, 2"""
