"""Loading the raw input tables of the service from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "ingredient_lines", "recipe_details", "vocab_files", "upload_notices", "image_labels",
    "taste_requests", "score_replies", "star_answers", "recipe_feedback",
    "recipe_submissions", "embeddings",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
