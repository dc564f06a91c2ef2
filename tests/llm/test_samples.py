from pyspark.sql import functions as F

from quarry.llm import samples


def test_small_shares_of_large_tables_are_drawn(spark):
    keys = spark.range(50_000_000)
    assert 10 <= keys.where(samples.drawn(F.col("id"), 5e-7)).count() <= 45
    assert keys.limit(1000).where(samples.drawn(F.col("id"), 1)).count() == 1000
