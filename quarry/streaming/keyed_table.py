"""A keyed Parquet table updated by micro-batches, one snapshot per batch.

Batch ``b`` writes ``<path>/batch=<b>`` as the latest earlier snapshot with
the batch's keys replaced by their new rows, then a ``_SUCCESS`` marker.  A
replayed batch (same id after a restart) rewrites the same snapshot from
the same predecessor, so results are exactly-once.  Readers take the
newest complete snapshot.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from quarry.session import _hadoop_path, path_exists


def _batches(spark: SparkSession, path: str) -> list[int]:
    if not path_exists(spark, path):
        return []
    fs, jpath = _hadoop_path(spark, path)
    out = []
    for status in fs.listStatus(jpath):
        m = re.fullmatch(r"batch=(\d+)", status.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete snapshot, or an empty table of ``schema``."""
    done = _batches(spark, path)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path}/batch={done[-1]}")


def merge(updates: DataFrame, batch_id: int, path: str, keys: list[str], schema: str) -> None:
    """Write snapshot ``batch_id``: the previous snapshot with ``updates`` upserted on ``keys``."""
    spark = updates.sparkSession
    earlier = [b for b in _batches(spark, path) if b < batch_id]
    if earlier:
        previous = spark.read.parquet(f"{path}/batch={earlier[-1]}")
        kept = previous.join(updates.select(*keys), keys, "left_anti")
        merged = kept.unionByName(updates.select(*previous.columns))
    else:
        merged = updates
    merged.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
