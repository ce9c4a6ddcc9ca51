"""Written intermediate tables: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.session import work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps read only the columns they use, a lost task re-reads its own split,
    and joins between staged tables can be split by adaptive execution when one key
    holds many rows.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
