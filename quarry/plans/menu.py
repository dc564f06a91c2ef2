"""Grouped-average jobs over raw menu lines.

Input ``menu_lines(line_id, line)``: raw CSV lines, split naively at every
comma.  Field 3 is the event label and field 18 the page count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import LOOSE, STRICT, ascii_integer
from quarry.operators import averages
from quarry.sources import sinks
from quarry.sources.menu import read_keyed_values, split_fields
from quarry.sources.tables import as_frame, read_table

TABLE = "menu_lines"


def _records(spark: SparkSession, root: str):
    return read_keyed_values(read_table(spark, root, TABLE))


def menu_record_parse(spark: SparkSession, root: str) -> DataFrame:
    """Positional label and value of every line with at least 19 fields."""
    return _records(spark, root).rows


def menu_label_clean_strict(spark: SparkSession, root: str) -> DataFrame:
    """Labels cleaned with the delete-first profile, one row per kept line."""
    rows = _records(spark, root).rows
    return averages.normalize_labels(rows, "label", STRICT).select("line_id", "label")


def menu_label_clean_loose(spark: SparkSession, root: str) -> DataFrame:
    """Labels cleaned with the delete-last profile, one row per kept line."""
    rows = _records(spark, root).rows
    return averages.normalize_labels(rows, "label", LOOSE).select("line_id", "label")


def menu_valid_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose page count is plain ASCII digits, as a 64-bit number."""
    rows = _records(spark, root).rows
    return averages.valid_measures(rows, "value", "pages").select("line_id", "pages")


def menu_event_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per loosely cleaned label, valid page count or not."""
    rows = averages.normalize_labels(_records(spark, root).rows, "label", LOOSE)
    return averages.group_count(rows, "label")


def menu_event_page_sums(spark: SparkSession, root: str) -> DataFrame:
    """Sum of valid page counts per loosely cleaned label."""
    rows = averages.normalize_labels(_records(spark, root).rows, "label", LOOSE)
    return averages.group_sum(rows, "label", "value")


def menu_event_average_valid(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean of valid page counts per strictly cleaned label."""
    return averages.group_average(_records(spark, root).rows, "label", "value", "valid")


def menu_event_average_all(spark: SparkSession, root: str) -> DataFrame:
    """Valid page-count sum over all rows per loosely cleaned label."""
    return averages.group_average(_records(spark, root).rows, "label", "value", "all")


def menu_label_profile_diff(spark: SparkSession, root: str) -> DataFrame:
    """Labels whose count or mean differs between the two average profiles."""
    return averages.profile_diff(_records(spark, root).rows, "label", "value")


def menu_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines per first reason that keeps them out of the strict average."""
    lines = read_table(spark, root, TABLE)
    fields = lines.select("line_id", split_fields().alias("f"))
    return averages.quality_reasons(fields).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def run_group_average(
    spark: SparkSession,
    table,
    output_dir: str,
    denominator: str = "valid",
    key_index: int = 3,
    value_index: int = 18,
) -> DataFrame:
    """Job: read menu lines, average per cleaned label, write text outputs.

    Writes ``<output_dir>/averages`` as ``label TAB n TAB mean`` sorted by
    label, and ``<output_dir>/quarantine`` with the line ids of lines too
    short to hold both fields.  Returns the result DataFrame.
    """
    parsed = read_keyed_values(as_frame(spark, table), key_index, value_index)
    result = averages.group_average(parsed.rows, "label", "value", denominator)
    sinks.write_group_averages(result, f"{output_dir}/averages")
    parsed.rejected.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return result


# --- Reference SQL (DuckDB, over a view named menu_lines) -------------------

_RECORDS_CTE = r"""
WITH parsed AS (
  SELECT line_id, string_split(line, ',') AS f FROM menu_lines
), records AS (
  SELECT line_id, f[4] AS label, f[19] AS value FROM parsed WHERE len(f) >= 19
)"""

# Delete-first cleaning of the column ``label``.
_STRICT_LABEL = r"""regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(label,
  '[''-]', '', 'g'), '[\^\[\],.!?"/:;@_(){}$&]', ' ', 'g')),
  '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' {2,}', ' ', 'g')"""

# Delete-last cleaning of the column ``label``.
_LOOSE_LABEL = r"""regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(label,
  '[\\\^\[\],.!?"/:;@_(){}$&]', ' ', 'g')),
  '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
  '', 'g'), '[''-]', '', 'g'), ' {2,}', ' ', 'g')"""

_VALID_VALUE = r"CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS BIGINT) END"

MENU_RECORD_PARSE_SQL = _RECORDS_CTE + "\nSELECT line_id, label, value FROM records"

MENU_LABEL_CLEAN_STRICT_SQL = (
    _RECORDS_CTE
    + f", cleaned AS (SELECT line_id, {_STRICT_LABEL} AS label FROM records)\n"
    + "SELECT line_id, label FROM cleaned WHERE length(label) > 0"
)

MENU_LABEL_CLEAN_LOOSE_SQL = (
    _RECORDS_CTE
    + f", cleaned AS (SELECT line_id, {_LOOSE_LABEL} AS label FROM records WHERE length(label) > 0)\n"
    + "SELECT line_id, label FROM cleaned WHERE length(label) > 0"
)

MENU_VALID_PAGE_COUNTS_SQL = (
    _RECORDS_CTE
    + f"\nSELECT line_id, pages FROM (SELECT line_id, {_VALID_VALUE} AS pages FROM records) WHERE pages IS NOT NULL"
)

_LOOSE_ROWS = (
    _RECORDS_CTE
    + f", loose AS (SELECT {_LOOSE_LABEL} AS label, {_VALID_VALUE} AS v FROM records WHERE length(label) > 0),\n"
    + "loose_rows AS (SELECT label, v FROM loose WHERE length(label) > 0)"
)

_STRICT_ROWS = (
    f", strict AS (SELECT {_STRICT_LABEL} AS label, {_VALID_VALUE} AS v FROM records),\n"
    + "strict_rows AS (SELECT label, v FROM strict WHERE length(label) > 0 AND v IS NOT NULL)"
)

MENU_EVENT_ROW_COUNTS_SQL = _LOOSE_ROWS + "\nSELECT label, count(*)::BIGINT AS n FROM loose_rows GROUP BY label"

MENU_EVENT_PAGE_SUMS_SQL = (
    _LOOSE_ROWS
    + "\nSELECT label, sum(v)::BIGINT AS total FROM loose_rows WHERE v IS NOT NULL GROUP BY label"
)

MENU_EVENT_AVERAGE_ALL_SQL = (
    _LOOSE_ROWS
    + "\nSELECT label, count(*)::BIGINT AS n, (sum(v)::DOUBLE / count(*)) AS mean"
    + " FROM loose_rows GROUP BY label HAVING count(v) > 0"
)

MENU_EVENT_AVERAGE_VALID_SQL = (
    _RECORDS_CTE
    + _STRICT_ROWS
    + "\nSELECT label, count(*)::BIGINT AS n, (sum(v)::DOUBLE / count(*)) AS mean FROM strict_rows GROUP BY label"
)

MENU_LABEL_PROFILE_DIFF_SQL = (
    _LOOSE_ROWS
    + _STRICT_ROWS
    + """,
a AS (SELECT label, count(*)::BIGINT AS n_valid, sum(v)::DOUBLE / count(*) AS mean_valid
      FROM strict_rows GROUP BY label),
b AS (SELECT label, count(*)::BIGINT AS n_all, sum(v)::DOUBLE / count(*) AS mean_all
      FROM loose_rows GROUP BY label HAVING count(v) > 0)
SELECT coalesce(a.label, b.label) AS label, n_valid, mean_valid, n_all, mean_all
FROM a FULL OUTER JOIN b ON a.label = b.label
WHERE a.label IS NULL OR b.label IS NULL OR n_valid <> n_all OR mean_valid <> mean_all"""
)

MENU_QUALITY_REPORT_SQL = (
    """
WITH parsed AS (SELECT line_id, string_split(line, ',') AS f FROM menu_lines),
fields AS (SELECT line_id, len(f) AS nf, f[4] AS label, f[19] AS value FROM parsed),
reasons AS (
  SELECT CASE WHEN nf < 19 THEN 'short'
              WHEN length(label) = 0 THEN 'empty_label'
              WHEN length("""
    + _STRICT_LABEL
    + """) = 0 THEN 'blank_label'
              WHEN ("""
    + _VALID_VALUE
    + """) IS NULL THEN 'bad_value'
              ELSE 'valid' END AS reason
  FROM fields)
SELECT reason, count(*)::BIGINT AS n FROM reasons GROUP BY reason"""
)
