"""Hilbert-curve order and shard cuts."""

import itertools
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from larder.llm.sharding import document_shards, hilbert_shards, with_hilbert_index


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_neighbouring_cells(spark, dimensions, bits):
    cells = list(itertools.product(range(2**bits), repeat=dimensions))
    names = [f"c{i}" for i in range(dimensions)]
    placed = with_hilbert_index(spark.createDataFrame(cells, ", ".join(f"{n} int" for n in names)), names, "h", bits)
    path = sorted(placed.collect(), key=lambda r: r.h)
    assert [r.h for r in path] == list(range(len(cells)))
    for a, b in itertools.pairwise(path):
        assert sum(abs(a[n] - b[n]) for n in names) == 1


def test_document_shards(spark):
    rows = [(i, None if i % 50 == 0 else "é" * (i % 97), f"s{i % 3 * (i % 5)}" if i % 11 else None, "en", i) for i in range(1003)]
    rows += [(7, "same", "s0", "en", 1)] * 300 + [(None, "", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, shard int")
    got = document_shards(docs).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16)) and len(got) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    data = {r[0]: (r[1] or "").encode() for r in rows if r[0] != 7}
    assert all((r.size, r.text_crc32) == (len(data[r.doc_id]) + 1, zlib.crc32(data[r.doc_id])) for r in got if r.doc_id != 7)


def test_fewer_rows_than_shards_and_empty(spark):
    docs = spark.createDataFrame([(i, float(i)) for i in range(5)], "id long, size double")
    assert sorted((r.shard, r.slot) for r in hilbert_shards(docs, ["size"], ["id"]).collect()) == [(i, 0) for i in range(5)]
    assert hilbert_shards(docs.limit(0), ["size"], ["id"]).collect() == []


def test_shards_are_narrow_in_every_dimension(spark):
    docs = spark.range(4096).selectExpr("id", "int(id % 64) as x", "int(id div 64) as y")
    ranges = hilbert_shards(docs, ["x", "y"], ["id"]).groupBy("shard").agg({"x": "max", "y": "max"}).collect()
    low = hilbert_shards(docs, ["x", "y"], ["id"]).groupBy("shard").agg({"x": "min", "y": "min"}).collect()
    low = {r.shard: r for r in low}
    for r in ranges:
        assert r["max(x)"] - low[r.shard]["min(x)"] < 32 and r["max(y)"] - low[r.shard]["min(y)"] < 32


def test_strings_with_a_common_start_are_told_apart(spark):
    docs = spark.range(4096).selectExpr("id", "concat('https://site', lpad(id % 64, 2, '0')) as source", "int(id div 64) as y")
    shards = hilbert_shards(docs, ["source", "y"], ["id"]).groupBy("shard").agg(F.countDistinct("source").alias("n")).collect()
    assert len(shards) == 16 and all(r.n <= 32 for r in shards)
