"""Reader for raw vote lines: ``voter<whitespace>candidate`` per line, ``#`` comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StructField, StructType

from quarry.functions.text import signed_ascii_integer
from quarry.sources.menu import Parsed, conform

# Schema of a parsed vote: its line position, the voter and the candidate.
EDGE_SCHEMA = StructType(
    [StructField("line_id", LongType(), False), StructField("src", LongType(), False), StructField("dst", LongType(), False)]
)


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, kind, src, dst)`` for every line; ``kind`` is edge, comment, blank or malformed."""
    trimmed = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    tokens = F.split(trimmed, r"\s+")
    src = signed_ascii_integer(F.get(tokens, 0))
    dst = signed_ascii_integer(F.get(tokens, 1))
    kind = (
        F.when(F.length(trimmed) == 0, "blank")
        .when(trimmed.startswith("#"), "comment")
        .when(src.isNotNull() & dst.isNotNull(), "edge")
        .otherwise("malformed")
    )
    return lines.select(F.col("line_id").cast("long").alias("line_id"), kind.alias("kind"), src.alias("src"), dst.alias("dst"))


def read_edges(lines: DataFrame, on_malformed: str = "drop") -> Parsed:
    """Directed edges ``(line_id, src, dst)`` from raw lines.

    Blank and ``#`` lines are skipped; a line whose first two
    whitespace-separated tokens are not both 64-bit integers is set aside
    as ``malformed``.  Further tokens are ignored.
    """
    kinds = parse_edge_lines(lines)
    rows = conform(kinds.where(F.col("kind") == "edge"), EDGE_SCHEMA)
    rejected = kinds.where(F.col("kind") == "malformed").select("line_id", F.col("kind").alias("reason"))
    return Parsed(rows, rejected).checked(on_malformed)
