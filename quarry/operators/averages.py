"""Label cleaning and grouped averages over keyed records.

Two variants of "count and mean per cleaned label" disagree on dirty input.
Both are offered:

* ``valid``: delete-first cleaning, count and mean over rows whose value is
  valid.
* ``all``: delete-last cleaning, valid sum divided by the count of *all*
  rows, dropping labels that have no valid value.

Each is one scan and one hash aggregate with map-side partial aggregation;
the keys are cleaned labels, so the shuffle carries one partial row per
label and task no matter how skewed a label is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import LOOSE, STRICT, ascii_integer, clean_label


def normalize_labels(df: DataFrame, col: str = "label", profile: str = STRICT) -> DataFrame:
    """Replace ``col`` with its cleaned form and drop rows that clean to empty.

    With the delete-last profile, rows whose raw label is empty are dropped
    before cleaning, as that job does.
    """
    if profile == LOOSE:
        df = df.where(F.length(col) > 0)
    cleaned = df.withColumn(col, clean_label(F.col(col), profile))
    return cleaned.where(F.length(col) > 0)


def valid_measures(df: DataFrame, col: str = "value", out: str = "pages") -> DataFrame:
    """Keep rows whose ``col`` is one or more ASCII digits, as a 64-bit ``out``."""
    return df.withColumn(out, ascii_integer(col)).where(F.col(out).isNotNull())


def group_count(df: DataFrame, key: str = "label") -> DataFrame:
    """Rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def group_sum(df: DataFrame, key: str = "label", value: str = "value") -> DataFrame:
    """Sum of the valid values per key (rows with invalid values are skipped)."""
    return (
        df.select(key, ascii_integer(value).alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(key)
        .agg(F.sum("_v").cast("long").alias("total"))
    )


def group_average(
    df: DataFrame,
    key: str = "label",
    value: str = "value",
    denominator: str = "valid",
) -> DataFrame:
    """Count and mean per cleaned key.

    ``denominator='valid'`` cleans with the delete-first profile and averages
    over valid rows only.  ``denominator='all'`` cleans with the delete-last
    profile and divides the valid sum by the number of all rows of the key,
    keeping only keys with at least one valid value.
    """
    if denominator == "valid":
        cleaned = normalize_labels(df.select(key, value), key, STRICT)
        kept = cleaned.select(key, ascii_integer(value).alias("_v")).where(
            F.col("_v").isNotNull()
        )
        return kept.groupBy(key).agg(
            F.count(F.lit(1)).alias("n"),
            (F.sum("_v") / F.count(F.lit(1))).cast("double").alias("mean"),
        )
    if denominator == "all":
        cleaned = normalize_labels(df.select(key, value), key, LOOSE)
        agg = cleaned.groupBy(key).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(ascii_integer(value)).alias("_total"),
        )
        return agg.where(F.col("_total").isNotNull()).select(
            key, "n", (F.col("_total") / F.col("n")).cast("double").alias("mean")
        )
    raise ValueError(f"denominator must be 'valid' or 'all', not {denominator!r}")


def profile_diff(df: DataFrame, key: str = "label", value: str = "value") -> DataFrame:
    """Labels where the two grouped-average profiles disagree.

    A full outer join of the two (small, aggregated) results; a label counts
    as disagreeing when it is missing on one side or its count or mean differs.
    """
    a = group_average(df, key, value, "valid").select(
        key, F.col("n").alias("n_valid"), F.col("mean").alias("mean_valid")
    )
    b = group_average(df, key, value, "all").select(
        key, F.col("n").alias("n_all"), F.col("mean").alias("mean_all")
    )
    joined = a.join(b, key, "full_outer")
    differs = (
        F.col("n_valid").isNull()
        | F.col("n_all").isNull()
        | (F.col("n_valid") != F.col("n_all"))
        | (F.col("mean_valid") != F.col("mean_all"))
    )
    return joined.where(differs).select(key, "n_valid", "mean_valid", "n_all", "mean_all")


def quality_reasons(fields: DataFrame, need: int = 19, key_index: int = 3, value_index: int = 18) -> DataFrame:
    """Give each split line the first reason that keeps it out of the strict average.

    ``fields`` has an array column ``f`` of comma-split fields.  Reasons, in
    order: ``short``, ``empty_label``, ``blank_label``, ``bad_value``,
    otherwise ``valid``.
    """
    label = F.get(F.col("f"), key_index)
    value = F.get(F.col("f"), value_index)
    reason = (
        F.when(F.size("f") < need, "short")
        .when(F.length(label) == 0, "empty_label")
        .when(F.length(clean_label(label, STRICT)) == 0, "blank_label")
        .when(ascii_integer(value).isNull(), "bad_value")
        .otherwise("valid")
    )
    return fields.select("line_id", reason.alias("reason"))
