"""Reader for rating rows and the cell table the factorization jobs use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from quarry.functions.text import finite_number, signed_ascii_integer
from quarry.sources.menu import Parsed, conform
from quarry.sources.tables import read_text_lines

# Schema of a usable rating row.
RATING_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("user_id", LongType(), False),
        StructField("movie_id", LongType(), False),
        StructField("rating", DoubleType(), False),
    ]
)


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, user_id, movie_id, rating)`` from comma-separated files that each begin with a header.

    ``line_id`` counts the data lines before, over all files in order.  The first three fields count,
    whatever the header says.  A line without two whole numbers and a finite one has a null rating, so
    :func:`read_ratings` sets it aside or fails.
    """
    fields = F.split("line", ",")

    def field(i: int) -> Column:
        return F.regexp_replace(F.get(fields, F.lit(i)), r'^[ \t"]+|[ \t\r"]+$', "")

    parsed = read_text_lines(spark, path, header=True).select(
        "line_id",
        signed_ascii_integer(field(0)).alias("user_id"),
        signed_ascii_integer(field(1)).alias("movie_id"),
        finite_number(field(2)).alias("rating"),
    )
    return parsed.withColumn("rating", F.when(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull(), F.col("rating")))


def read_ratings(ratings: DataFrame, on_malformed: str = "drop") -> Parsed:
    """Usable rating rows ``(line_id, user_id, movie_id, rating)``.

    A row is usable when ``user_id`` and ``rating`` are present and the
    rating is not NaN; values such as -1, 0 or 10 are kept as given.  Other
    rows are set aside with reason ``null_user``, ``null_rating`` or
    ``nan_rating``.
    """
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("rating").isNull(), "null_rating")
        .when(F.isnan("rating"), "nan_rating")
    )
    usable = F.col("user_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    tagged = ratings.select("line_id", "user_id", "movie_id", "rating", reason.alias("_reason"))
    # Plain predicates on the source columns, so the scan receives them as pushed filters.
    rows = conform(ratings.where(usable), RATING_SCHEMA)
    rejected = tagged.where(F.col("_reason").isNotNull()).select("line_id", F.col("_reason").alias("reason"))
    return Parsed(rows, rejected).checked(on_malformed)


def latest_cells(rows: DataFrame) -> DataFrame:
    """One row per ``(user_id, movie_id)``: the rating of the row with the largest line_id.

    A single hash aggregate on the cell key, with map-side partial
    aggregation of ``max(struct(line_id, rating))``.
    """
    latest = rows.groupBy("user_id", "movie_id").agg(F.max(F.struct("line_id", "rating")).alias("_last"))
    return latest.select(
        "user_id", "movie_id", F.col("_last.rating").alias("rating"), F.col("_last.line_id").alias("line_id")
    )
