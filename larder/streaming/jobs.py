"""Streaming jobs: upload notices, photo search, taste recommendations, ratings.

Each job reads a folder of Parquet files as a stream with a declared schema, keeps
its state (deduplication keys, latest ratings) in the checkpoint, and writes every
micro-batch to its own ``batch_id`` folder, so a replayed batch replaces its output
and a restart from the checkpoint neither loses nor repeats rows. Ranking and
paging need whole-table operators that streaming DataFrames do not allow, so they
run inside ``foreachBatch`` on each batch, against static tables prepared before the
stream starts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.plans import recommend as rc
from larder.plans import search as se
from larder.plans.search import PHOTO
from larder.plans.users import round_half_up_avg
from larder.schemas import RECIPE_COLUMNS, RECIPE_SCHEMA
from larder.sources.notices import flatten_records, records_of
from larder.streaming import sink
from larder.streaming.ratings import current_ratings, summary_of


def stream_table(spark: SparkSession, folder: str, schema, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(df: DataFrame, checkpoint: str, handler, trigger_once: bool = True,
           output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
                .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


# ---------------------------------------------------------------- outputs

NOTICES = "notice_id long, arrived_at timestamp, body string"
RECORDS = ("notice_id long, record_pos int, arrived_at timestamp, bucket string, object_key string, "
           "size long, event_time timestamp")
ATTACHED = ("notice_id long, record_pos int, bucket string, object_key string, "
            "labels array<struct<name: string, confidence: double>>")
RESPONSES = ("bucket string, object_key string, error_code int, total long, recipe_name array<string>, "
             "recipe_url array<string>, recipe_cuisine array<array<string>>, run int")
RECOMMENDATIONS = ", ".join(["request_id long, rank int, label int",
                             *(f"{f.name} {f.dataType.simpleString()}" for f in RECIPE_SCHEMA.fields)])


# ---------------------------------------------------------------- upload notices

@dataclass
class NoticeOutputs:
    root: str

    @property
    def notices(self) -> str:
        return f"{self.root}/notices"

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def attached(self) -> str:
        return f"{self.root}/attached"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def start_notice_stream(notices: DataFrame, out: NoticeOutputs, checkpoint: str,
                        labels: DataFrame | None = None,
                        trigger_once: bool = True) -> StreamingQuery:
    """Deduplicate notices by id (earliest arrival wins) and flatten their records.

    A streaming aggregation per notice_id keeps each notice's earliest arrival in
    state; every batch emits the notices it touched. Redeliveries in later batches
    only touch a notice again, which rewrites the same record rows.
    """
    first = F.min(F.struct("arrived_at", "body")).alias("_first")
    per_notice = (notices.groupBy("notice_id").agg(first)
                         .select("notice_id", "_first.arrived_at", "_first.body"))

    if labels is not None:  # a photo's repeated label rows are equal
        labels = labels.dropDuplicates(PHOTO)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_records", records_of(F.col("body"))).persist()
        try:
            sink.write_batch(batch.select("notice_id", "arrived_at", "body"), out.notices,
                             batch_id)
            records = flatten_records(batch.where(F.col("_records").isNotNull()))
            sink.write_batch(records, out.records, batch_id)
            if labels is not None:
                attached = records.join(labels, PHOTO, "left").select(
                    "notice_id", "record_pos", *PHOTO, "labels")
                sink.write_batch(attached, out.attached, batch_id)
            sink.write_batch(batch.where(F.col("_records").isNull())
                                  .select("notice_id", "arrived_at", "body"),
                             out.quarantine, batch_id)
        finally:
            batch.unpersist()

    return _start(per_notice, checkpoint, handle, trigger_once, output_mode="update")


def read_notices(spark: SparkSession, out: NoticeOutputs) -> DataFrame:
    """(notice_id, arrived_at, body): one row per notice, earliest arrival."""
    return sink.latest_per_key(sink.read_batches(spark, out.notices, NOTICES), ["notice_id"])


def read_records(spark: SparkSession, out: NoticeOutputs, attached: bool = False) -> DataFrame:
    """One row per (notice_id, record_pos) of every readable notice."""
    batches = (sink.read_batches(spark, out.attached, ATTACHED) if attached
               else sink.read_batches(spark, out.records, RECORDS))
    return sink.latest_per_key(batches, ["notice_id"])


# ---------------------------------------------------------------- photo search

def start_search_stream(notices: DataFrame, terms: DataFrame, recipes: DataFrame,
                        out_root: str, checkpoint: str, mode: str = "token",
                        trigger_once: bool = True, run: int = 1) -> StreamingQuery:
    """Answer every uploaded photo once as notices stream in.

    Each answer is marked with the ``run`` that gave it. A restart from the checkpoint, with
    the next number, answers what is new; photos answered before keep their answers.

    Records of readable notices are deduplicated on (bucket, object_key) in the
    stream's state, so redeliveries and repeated notices add nothing; unreadable
    notices are deduplicated by notice_id and quarantined. ``terms`` and ``recipes``
    are static tables, materialized before the stream starts.
    """
    with_recs = notices.withColumn("_records", records_of(F.col("body")))
    good = (with_recs.where(F.col("_records").isNotNull())
                     .select(F.posexplode("_records").alias("_pos", "_rec"))
                     .select(F.try_variant_get("_rec", "$.s3.bucket.name", "string").alias("bucket"),
                             F.try_variant_get("_rec", "$.s3.object.key", "string")
                              .alias("object_key"),
                             F.lit(None).cast("long").alias("bad_notice"),
                             F.lit(None).cast("string").alias("body")))
    bad = (with_recs.where(F.col("_records").isNull())
                    .select(F.lit(None).cast("string").alias("bucket"),
                            F.lit(None).cast("string").alias("object_key"),
                            F.col("notice_id").alias("bad_notice"), "body"))
    uploads = good.unionByName(bad).dropDuplicates(["bucket", "object_key", "bad_notice"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sink.write_batch(batch.where(F.col("bad_notice").isNotNull())
                                  .select(F.col("bad_notice").alias("notice_id"), "body"),
                             f"{out_root}/quarantine", batch_id)
            ups = batch.where(F.col("bad_notice").isNull()).select(*PHOTO)
            answers = se.search_responses(ups, terms, recipes, mode).withColumn("run", F.lit(run))
            sink.write_batch(answers, f"{out_root}/responses", batch_id)
        finally:
            batch.unpersist()

    return _start(uploads, checkpoint, handle, trigger_once)


def read_responses(spark: SparkSession, out_root: str) -> DataFrame:
    """Every answer so far, with the run that gave it."""
    return sink.read_batches(spark, f"{out_root}/responses", RESPONSES).drop("batch_id")


# ---------------------------------------------------------------- recommendations

def start_recommend_stream(requests: DataFrame, members: rc.ClusterMembers,
                           recipes: DataFrame, centroids, out_root: str, checkpoint: str,
                           seed: int = 0, trigger_once: bool = True) -> StreamingQuery:
    """Answer every taste request once; retries (same request_id) are dropped by the
    stream's deduplication state and malformed payloads are set aside."""
    distinct = requests.dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _, valid = rc.parse_vector(F.col("payload"))
            sink.write_batch(batch.where(~valid).select("request_id", "user_id", "payload"),
                             f"{out_root}/malformed", batch_id)
            labelled = rc.nearest_cluster(rc.decode_taste_payloads(batch).where("valid"),
                                          centroids)
            picks = rc.random_page(labelled, members, seed=seed)
            recs = rc.hydrate(picks, recipes).select("request_id", "rank", "label",
                                                    *RECIPE_COLUMNS)
            sink.write_batch(recs, f"{out_root}/recommendations", batch_id)
        finally:
            batch.unpersist()

    return _start(distinct, checkpoint, handle, trigger_once)


def read_recommendations(spark: SparkSession, out_root: str) -> DataFrame:
    return sink.read_batches(spark, f"{out_root}/recommendations", RECOMMENDATIONS).drop("batch_id")


# ---------------------------------------------------------------- rating summary

def start_rating_stream(feedback: DataFrame, out_root: str, checkpoint: str,
                        trigger_once: bool = True) -> StreamingQuery:
    """Keep each recipe's current rating count and average as feedback streams in.

    The latest rating per (user, recipe) lives in the stream's state (a native
    streaming aggregation, see ``larder.streaming.ratings``). The query runs in
    complete mode: every micro-batch sees the whole current state, reduces it
    map-side to one (n, total) row per recipe and writes that summary as its own
    version, so a replayed batch rebuilds the same version from the same state.
    Each batch costs one scan of the state on the JVM, with no per-key Python.
    """
    current = current_ratings(feedback)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(summary_of(batch), f"{out_root}/summary", batch_id)

    return _start(current, checkpoint, handle, trigger_once, output_mode="complete")


def _summary_columns() -> list:
    return ["recipe_row", F.col("n").cast("long"), round_half_up_avg(F.col("total"), F.col("n")).alias("avg_rating")]


def read_rating_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """(recipe_row, n, avg_rating) from the newest summary version."""
    last = sink.last_batch_before(spark, f"{out_root}/summary", 1 << 62)
    if last is None:
        return spark.createDataFrame([], "recipe_row long, n long, avg_rating decimal(2,1)")
    return spark.read.parquet(last).select(*_summary_columns())


def read_rating_versions(spark: SparkSession, out_root: str) -> DataFrame:
    """(batch, recipe_row, n, avg_rating): the whole summary as it stood after each batch, from 1."""
    versions = sink.read_batches(spark, f"{out_root}/summary", "recipe_row long, n long, total long")
    return versions.select((F.col("batch_id") + 1).alias("batch"), *_summary_columns())
