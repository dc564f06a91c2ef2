"""Reader for raw menu records: comma-split lines with positional fields."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Schema of a parsed menu record: the line position and two raw fields.
KEYED_VALUE_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("label", StringType(), True),
        StructField("value", StringType(), True),
    ]
)

LABEL_FIELD = 3
VALUE_FIELD = 18


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns of ``schema`` in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Parsed(NamedTuple):
    """Rows a reader accepts, and the rows it sets aside with a reason."""

    rows: DataFrame
    rejected: DataFrame

    def checked(self, on_malformed: str = "drop") -> "Parsed":
        """``'drop'`` keeps set-aside rows apart; ``'fail'`` raises if there are any."""
        if on_malformed == "drop":
            return self
        if on_malformed == "fail":
            bad = self.rejected.limit(5).collect()
            if bad:
                raise ValueError(f"malformed input rows, for example {[tuple(r) for r in bad]}")
            return self
        raise ValueError("on_malformed must be 'drop' or 'fail'")


def split_fields(line_col: str = "line"):
    """Split at every comma, keeping empty fields (trailing ones too) and ignoring quotes."""
    return F.split(F.col(line_col), ",", -1)


def read_keyed_values(
    lines: DataFrame,
    key_index: int = LABEL_FIELD,
    value_index: int = VALUE_FIELD,
    on_malformed: str = "drop",
) -> Parsed:
    """Turn ``(line_id, line)`` rows into ``(line_id, label, value)``.

    A line gives a row when it has more fields than ``max(key_index,
    value_index)``; fields are taken exactly as written.  Shorter lines,
    blank ones included, are set aside with reason ``short``.
    """
    need = max(key_index, value_index) + 1
    fields = lines.select("line_id", split_fields().alias("f"))
    ok = F.size("f") >= need
    rows = fields.where(ok).select(
        F.col("line_id").cast("long").alias("line_id"),
        F.get(F.col("f"), key_index).alias("label"),
        F.get(F.col("f"), value_index).alias("value"),
    )
    rows = conform(rows, KEYED_VALUE_SCHEMA)
    rejected = fields.where(~ok).select(
        F.col("line_id").cast("long").alias("line_id"),
        F.lit("short").alias("reason"),
    )
    return Parsed(rows, rejected).checked(on_malformed)
