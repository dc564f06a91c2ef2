"""Reader for raw basket lines: comma-separated integer item codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from quarry.functions.text import ascii_integer
from quarry.sources.menu import Parsed, conform

# Schema of a parsed basket: its line position and the items in line order.
BASKET_SCHEMA = StructType(
    [StructField("basket_id", LongType(), False), StructField("items", ArrayType(LongType()), False)]
)

# ASCII whitespace trimmed from each token.
TOKEN_SPACE = r"^[ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+$"


def read_baskets(lines: DataFrame, distinct: bool = False, on_malformed: str = "drop") -> Parsed:
    """Turn ``(line_id, line)`` rows into ``(basket_id, items array<bigint>)``.

    Each line is split at every comma and each token trimmed; tokens of ASCII
    digits become 64-bit items and every other token (empty, ``x``,
    ``NULL``, ``7.0``, ``-3``) is dropped.  Items keep line order and repeats
    unless ``distinct`` is set, in which case repeats within the line are
    removed.  A line without any item is no basket.

    ``rejected`` lists ``(line_id, reason)`` for lines that lost a token
    (``dropped_tokens``) or hold no item at all (``no_item``).
    """
    tokens = F.transform(F.split(F.col("line"), ",", -1), lambda t: F.regexp_replace(t, TOKEN_SPACE, ""))
    parsed = lines.select(
        F.col("line_id").cast("long").alias("basket_id"),
        F.transform(tokens, lambda t: ascii_integer(t)).alias("_raw"),
    ).select(
        "basket_id",
        F.filter("_raw", lambda x: x.isNotNull()).alias("items"),
        F.size("_raw").alias("_n_tokens"),
    )
    rows = conform(
        parsed.where(F.size("items") > 0).select(
            "basket_id", (F.array_distinct("items") if distinct else F.col("items")).alias("items")
        ),
        BASKET_SCHEMA,
    )
    rejected = parsed.where((F.size("items") == 0) | (F.size("items") < F.col("_n_tokens"))).select(
        F.col("basket_id").alias("line_id"),
        F.when(F.size("items") == 0, "no_item").otherwise("dropped_tokens").alias("reason"),
    )
    return Parsed(rows, rejected).checked(on_malformed)
