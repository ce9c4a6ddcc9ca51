"""Archives written, normalised and read back."""

import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from larder.llm.warc import archived_pages, normalise, read_records, write_archives


def test_pages_come_back(spark):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    rows = [(5, "http://a/\nx", big), (3, None, big), (9, "u", big), (3, None, big), (1, "u", "short"), (2, "u", "short"),
            (4, "u", None), (6, "u", ""), (None, "u", big), (7, "é", "z" * 3_000_000), (8, "u", "y" * 100), (10, "u", "y" * 100)]
    pages = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "page_id long, url string, html string, row long").repartition(3)
    got = archived_pages(pages).collect()
    data = sorted(((r[0], len((r[2] or "").encode()), hashlib.sha256((r[2] or "").encode()).hexdigest()) for r in rows), key=str)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest) for r in got), key=str) == data
    kinds = sorted(((r.page_id, r.record_type, r.refers_to) for r in got if r.payload_bytes >= 100), key=str)
    assert kinds == sorted([(3, "response", None), (3, "revisit", 3), (5, "revisit", 3), (9, "revisit", 3), (None, "revisit", 3),
                            (7, "response", None), (8, "response", None), (10, "revisit", 8)], key=str)
    assert all(r.record_type == "response" for r in got if r.payload_bytes < 100)
    assert archived_pages(pages.limit(0)).collect() == []


def test_every_record_is_a_member_of_its_own(spark, scratch):
    records = spark.range(50).select(F.concat(F.lit("urn:x:"), "id").alias("record_id"), F.lit("u").alias("uri"),
                                     F.encode(F.repeat(F.col("id").cast("string"), 30), "UTF-8").alias("payload"), F.col("id").alias("order"))
    index = normalise(write_archives(records.coalesce(2), f"{scratch}/whole"), f"{scratch}/members")
    for row in index.collect():
        with open(row.path, "rb") as file:
            file.seek(row.offset)
            record = gzip.decompress(file.read(row.length))
        assert record.startswith(b"WARC/1.1\r\n") and f"<{row.record_id}>".encode() in record and record.count(b"WARC/1.1") == 1
        assert f"{row.offset}\t{row.length}\t{row.record_id}\tresponse" in Path(f"{row.path}.idx").read_text().splitlines()
    one = index.where("record_id = 'urn:x:7'")
    assert [bytes(r.payload) for r in read_records(one).collect()] == [b"7" * 30]
