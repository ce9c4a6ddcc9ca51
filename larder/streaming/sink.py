"""Idempotent micro-batch output: one folder per batch id.

``foreachBatch`` may run a batch twice (a restart replays the last uncommitted
batch). Each batch overwrites only its own folder ``batch_id=N``, so a replay
replaces its earlier output and never adds rows. Readers take the folders written
so far; keyed readers keep, per key, the rows of the highest batch id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def _exists(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_batches(spark: SparkSession, root: str, columns: str | None = None) -> DataFrame:
    """All batch folders as one table with a ``batch_id`` column.

    ``columns`` names the table's columns and their types. With them, the table has no rows
    before the first batch; without, they are taken from the files, which must exist.
    """
    if columns is None:
        return spark.read.option("basePath", root).parquet(root)
    schema = f"{columns}, batch_id int"
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", root).schema(schema).parquet(root)


def latest_per_key(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of each key's highest batch id (all of them when a key has several rows)."""
    w = Window.partitionBy(*keys)
    return (batches.withColumn("_last", F.max("batch_id").over(w))
                   .where(F.col("batch_id") == F.col("_last"))
                   .drop("_last", "batch_id"))


def last_batch_before(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Path of the highest batch folder below ``batch_id``, if any."""
    if not _exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            n = int(name.split("=", 1)[1])
            if n < batch_id and (best is None or n > best):
                best = n
    return None if best is None else batch_path(root, best)
