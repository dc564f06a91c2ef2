import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType())])


@pytest.fixture
def documents(spark):
    """Builds a table of documents from ``(doc_id, text)`` rows, with columns of awkward names."""

    def build(rows, *, extra=True):
        df = spark.createDataFrame(rows, SCHEMA)
        if extra:
            for name in ("row", "key", "spans", "hash", "bucket", "score", "kept", "length", "word"):
                df = df.selectExpr("*", f"'extra' as {name}")
        return df

    return build
