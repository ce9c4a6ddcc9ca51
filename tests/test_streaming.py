"""Streaming jobs: files arriving in any order, repeats, and stop/restart.

Each test feeds a folder of Parquet files to a stream, runs it until the files
present are processed, adds more files (including late and repeated rows), runs it
again from the same checkpoint, and compares the final result with the batch job
on all rows.
"""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larder.jobs import search
from larder.jobs import streaming as stream_jobs
from larder.streaming import jobs as sj
from larder.streaming import sink

FEEDBACK = pa.schema([("feedback_id", pa.int64()), ("user_id", pa.int64()),
                      ("recipe_row", pa.int64()), ("given_at", pa.timestamp("us", tz="UTC")),
                      ("stars", pa.int32()), ("favorite", pa.bool_())])


def _t(minutes):
    return dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def _feedback_files():
    # Made-up feedback for the test: user 1 re-rates recipe 7; the older rating
    # arrives in the last file; rows repeat across files; stars 0 and null only
    # carry a favourite; recipe 7 is popular; ties on given_at go to feedback_id.
    a = [(1, 1, 7, _t(10), 5, None), (2, 2, 7, _t(11), 3, True), (3, 3, 8, _t(12), 4, None),
         (4, 4, 7, _t(13), 0, True), (5, 5, 9, _t(14), None, False)]
    b = [(6, 1, 7, _t(20), 2, None), (2, 2, 7, _t(11), 3, True), (7, 3, 8, _t(12), 1, None),
         (8, 6, 7, _t(15), 4, None), (9, 7, 7, _t(15), 5, None)]
    c = [(10, 1, 7, _t(5), 1, None), (6, 1, 7, _t(20), 2, None), (11, 5, 9, _t(1), 2, None),
         (12, 8, 10, _t(2), 3, None), (13, 8, 10, _t(2), 4, None)]
    return [a, b, c]


def _write(folder, name, rows, schema):
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, name))


def _as_set(df):
    return {tuple(r) for r in df.select("recipe_row", "n", "avg_rating").collect()}


def _split_notices(tables_dir):
    """The notice table split into three files by notice id, with every tenth notice
    delivered again in a fourth file."""
    notices = pq.read_table(f"{tables_dir}/upload_notices.parquet")
    ids = notices.column("notice_id")
    tables = [notices.filter(pc.equal(pc.bit_wise_and(ids, 3), p)) for p in range(4)]
    again = notices.filter(pc.equal(pc.bit_wise_and(ids, 7), 0))
    return tables, again


def test_notice_dedupe_across_restarts(spark, sf_small):
    src = tempfile.mkdtemp(prefix="larder-test-notices-")
    work = tempfile.mkdtemp(prefix="larder-test-stream-")
    schema = spark.read.parquet(f"{sf_small}/upload_notices.parquet").schema
    tables, again = _split_notices(sf_small)
    out = sj.NoticeOutputs(f"{work}/out")

    def run():
        feed = sj.stream_table(spark, src, schema)
        sj.start_notice_stream(feed, out, f"{work}/checkpoint").awaitTermination()
        return sj.read_notices(spark, out)

    pq.write_table(tables[2], f"{src}/a.parquet")
    pq.write_table(tables[0], f"{src}/b.parquet")
    run()
    pq.write_table(tables[3], f"{src}/c.parquet")
    pq.write_table(tables[1], f"{src}/d.parquet")
    pq.write_table(again, f"{src}/e.parquet")
    got = run()
    all_rows = spark.read.parquet(f"{sf_small}/upload_notices.parquet")
    first = all_rows.groupBy("notice_id").agg(F.min(F.struct("arrived_at", "body")).alias("f"))
    want = first.select("notice_id", "f.arrived_at", "f.body")
    assert got.count() == want.count() == all_rows.select("notice_id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_search_equals_batch_search(spark, sf_small):
    streamed = stream_jobs.stream_search(spark, sf_small)
    batch = search.search_by_labels(spark, sf_small)
    cols = batch.columns
    assert set(streamed.columns) >= set(cols)
    assert streamed.select(*cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select(*cols)).count() == 0


def test_replayed_batch_replaces_its_output(spark):
    root = tempfile.mkdtemp(prefix="larder-test-sink-")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    sink.write_batch(rows, root, 0)
    sink.write_batch(rows.where("k = 1"), root, 1)
    sink.write_batch(rows.where("k = 1"), root, 1)
    back = sink.read_batches(spark, root)
    assert sorted((r["k"], r["batch_id"]) for r in back.collect()) == [(1, 0), (1, 1), (2, 0)]
    assert sink.last_batch_before(spark, root, 1).endswith("batch_id=0")


def test_tables_stored_as_folders_stream_like_single_files(spark, data_dir, scratch):
    for name in ("upload_notices", "image_labels", "recipe_feedback"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.repartition(4).write.parquet(f"{scratch}/{name}.parquet")
    for job in (stream_jobs.dedupe_upload_notices, stream_jobs.stream_rating_summary):
        from_folder, from_file = job(spark, scratch), job(spark, f"{data_dir}/sf0.001")
        assert from_folder.count() > 0
        assert from_folder.exceptAll(from_file).isEmpty() and from_file.exceptAll(from_folder).isEmpty()
    attached = stream_jobs.attach_detections(spark, scratch)
    assert attached.count() == attached.select("notice_id", "record_pos").distinct().count() > 0
