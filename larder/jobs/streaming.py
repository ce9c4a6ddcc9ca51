"""Streaming jobs over the raw tables: each reads its input table as a stream, runs
until the data available at start is processed, and returns the final result read
from its output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.common import default_assignments, raw, recipes
from larder.operators import kmeans
from larder.plans import recommend as rc
from larder.plans import search as se
from larder.session import materialize, work_dir
from larder.streaming import jobs as sj
from larder.streaming import sink
from larder.tables import table_path


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table as a stream: a folder of part files is read as it is, a single file
    through its parent folder, since Spark streams folders only."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    if sink.is_folder(spark, path):
        return sj.stream_table(spark, path, schema)
    return sj.stream_table(spark, tables_dir, schema, glob=f"{name}.parquet")


def _notices(spark: SparkSession, tables_dir: str, labels: DataFrame | None = None):
    root = work_dir(spark, "notices")
    out = sj.NoticeOutputs(f"{root}/out")
    query = sj.start_notice_stream(_stream(spark, tables_dir, "upload_notices"), out,
                                   f"{root}/checkpoint", labels=labels)
    query.awaitTermination()
    return out


def flatten_upload_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload notifications read as a stream, one row per uploaded object."""
    out = _notices(spark, tables_dir)
    return sj.read_records(spark, out).select(
        "notice_id", "record_pos", "arrived_at", "bucket", "object_key", "size", "event_time")


def dedupe_upload_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per notice, its earliest delivery, however deliveries are batched."""
    return sj.read_notices(spark, _notices(spark, tables_dir))


def attach_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each streamed upload record with its detected labels (null when none)."""
    out = _notices(spark, tables_dir, labels=raw(spark, tables_dir, "image_labels"))
    return sj.read_records(spark, out, attached=True)


def stream_search(spark: SparkSession, tables_dir: str, mode: str = "token") -> DataFrame:
    """Every uploaded photo answered with its search result as notices stream in."""
    root = work_dir(spark, "stream-search")
    terms = materialize(se.photo_terms(raw(spark, tables_dir, "image_labels"),
                                       raw(spark, tables_dir, "vocab_files")))
    query = sj.start_search_stream(_stream(spark, tables_dir, "upload_notices"), terms,
                                   recipes(spark, tables_dir), f"{root}/out",
                                   f"{root}/checkpoint", mode)
    query.awaitTermination()
    return sj.read_responses(spark, f"{root}/out").drop("run")


def stream_recommend(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Every taste request answered with up to five recipes as requests stream in."""
    root = work_dir(spark, "stream-recommend")
    r = recipes(spark, tables_dir)
    members = rc.number_members(default_assignments(spark, tables_dir, r))
    query = sj.start_recommend_stream(_stream(spark, tables_dir, "taste_requests"), members, r,
                                      kmeans.default_centroids(), f"{root}/out",
                                      f"{root}/checkpoint", seed)
    query.awaitTermination()
    return sj.read_recommendations(spark, f"{root}/out")


def stream_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recipe's rating count and average kept current as feedback streams in."""
    root = work_dir(spark, "stream-ratings")
    query = sj.start_rating_stream(_stream(spark, tables_dir, "recipe_feedback"),
                                   f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return sj.read_rating_summary(spark, f"{root}/out")


