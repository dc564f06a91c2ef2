"""Label cleaning and the two grouped-average profiles on a worked example."""

from pyspark.sql import functions as F

from quarry.functions.text import LOOSE, STRICT, ascii_integer, clean_label, signed_ascii_integer
from quarry.operators import averages

# Made-up (label, page count) pairs with the kinds of dirt raw menu records carry.
ROWS = [
    ("Dinner", "4"),
    ("[DINNER]", "2"),
    ("dinner;", ""),
    ("New-Year's  Eve", "3"),
    ("- lunch", "6"),
    ("Lunch", "2"),
    ("a\\b", "5"),
    ("?!", "9"),
    ("", "7"),
    ("tea", "n/a"),
]


def _frame(spark):
    return spark.createDataFrame(ROWS, "label string, value string")


def _as_dict(df):
    return {r["label"]: (r["n"], round(r["mean"], 9)) for r in df.collect()}


def test_valid_profile(spark):
    got = _as_dict(averages.group_average(_frame(spark), denominator="valid"))
    assert got == {"a\\b": (1, 5.0), "dinner": (2, 3.0), "lunch": (2, 4.0), "newyears eve": (1, 3.0)}


def test_all_rows_profile(spark):
    got = _as_dict(averages.group_average(_frame(spark), denominator="all"))
    assert got == {" lunch": (1, 6.0), "a b": (1, 5.0), "dinner": (3, 2.0), "lunch": (1, 2.0), "newyears eve": (1, 3.0)}


def test_strict_cleaning_is_idempotent_and_keeps_tabs(spark):
    df = spark.createDataFrame([("  Tea\tTime  ",), ("ÉTÉ  [x]",), ("\x01a--b",)], "label string")
    once = df.select(clean_label(F.col("label"), STRICT).alias("c"))
    twice = once.select(clean_label(F.col("c"), STRICT).alias("c"))
    assert [r["c"] for r in once.collect()] == ["tea\ttime", "été x", "ab"]
    assert [r["c"] for r in twice.collect()] == [r["c"] for r in once.collect()]


def test_loose_trims_unicode_whitespace(spark):
    df = spark.createDataFrame([("　Dinner ",), ("'- x'",)], "label string")
    got = [r["c"] for r in df.select(clean_label(F.col("label"), LOOSE).alias("c")).collect()]
    assert got == ["dinner", " x"]


def test_quality_reasons_cover_every_line(spark):
    fields = spark.createDataFrame(
        [(1, ["a"] * 3), (2, ["x", "y", "z", "", *["1"] * 15]), (3, ["x", "y", "z", "?!", *["1"] * 15]),
         (4, ["x", "y", "z", "Tea", *["1"] * 14, "n/a"]), (5, ["x", "y", "z", "Tea", *["1"] * 15])],
        "line_id long, f array<string>",
    )
    got = {r["line_id"]: r["reason"] for r in averages.quality_reasons(fields).collect()}
    assert got == {1: "short", 2: "empty_label", 3: "blank_label", 4: "bad_value", 5: "valid"}


def test_a_trailing_line_break_is_no_digit(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("-3\n",)], "v string")
    got = rows.select(ascii_integer("v").alias("a"), signed_ascii_integer("v").alias("s")).collect()
    assert [tuple(r) for r in got] == [(12, 12), (None, None), (None, None), (None, None)]
