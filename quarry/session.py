"""Session-level helpers: checkpoint folder lookup, lineage cuts, path tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session names.

    The folder comes from ``SparkContext.getCheckpointDir()`` or, failing
    that, from the ``spark.checkpoint.dir`` setting.  The library never
    invents a folder of its own: iterative jobs must be able to survive the
    loss of an executor, which a machine-local folder cannot promise.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "iterative jobs need a shared checkpoint folder: set spark.checkpoint.dir"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Writing a table (rather than ``DataFrame.checkpoint``) survives executor
    loss just the same, and the re-read plan carries its true on-disk size,
    so iterative jobs keep accurate statistics for join planning instead of
    compounding size estimates round after round.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, "table")
    df.write.parquet(path)
    return spark.read.parquet(path)


def bucketed(df: DataFrame, *keys: str, count: int | None = None) -> DataFrame:
    """Write ``df`` into the shared checkpoint folder, dealt out by ``keys``, and read it back.

    There are ``count`` buckets, or as many as the session has shuffle partitions.

    Joins and aggregates on ``keys`` read the buckets where they are needed and don't move the table.
    The catalog entry that bucketing needs is dropped again; the files stay.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, "buckets")
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    count = count or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(count, *keys).write.bucketBy(count, *keys).sortBy(*keys)
    dealt.option("path", path).format("parquet").saveAsTable(name)
    table = spark.table(name)
    table.schema  # Resolves the table while the catalog knows it.
    spark.sql(f"DROP TABLE {name}")
    return table


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on whatever file system it names."""
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a folder on whatever file system it names."""
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex}"


def claim_output(spark: SparkSession, output_dir: str, settings: dict, data: DataFrame) -> None:
    """Mark ``output_dir`` as belonging to one run: its settings and a checksum of its input.

    A run that is resumed finds its own mark.  A run with other settings or other data would
    continue from rounds that aren't its own, so it is refused.
    """
    sums = data.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64(*data.columns), F.lit(2**31)))).first()
    mark = json.dumps({**settings, "rows": sums[0], "checksum": sums[1]}, sort_keys=True)
    path = f"{output_dir}/settings"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(mark,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    elif (found := spark.read.text(path).first()[0]) != mark:
        raise ValueError(f"{output_dir} holds the state of another run: {found}, not {mark}")
