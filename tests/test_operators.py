"""Small reusable operators: latest-by reduction, centroid collection, versioned
tables and keyed upserts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from larder.operators import kmeans
from larder.operators.grouping import latest_by
from larder.plans.records import upsert_by_key


def test_latest_by_ties_repeats_and_validity(spark):
    rows = [(1, 10, 1, "a"), (1, 10, 1, "a"), (1, 12, 0, "b"), (1, 12, 3, None),
            (2, 5, 1, "x"), (3, 7, 1, None)]
    df = spark.createDataFrame(rows, "k long, ts long, id long, v string")
    # every row counts: the highest (ts, id) wins, exact repeats change nothing
    got = {r["k"]: r["v"] for r in latest_by(df, ["k"], ["v"], ["ts", "id"]).collect()}
    assert got == {1: None, 2: "x", 3: None}
    # only rows with a value count
    valid = F.col("v").isNotNull()
    got = {r["k"]: r["v"] for r in latest_by(df, ["k"], ["v"], ["ts", "id"], valid).collect()}
    assert got == {1: "b", 2: "x", 3: None}


def test_centroids_of_checks_labels_and_size(spark):
    table = kmeans.centroid_frame(spark, [[0.1, 0.2], [0.3, 0.4]])
    assert kmeans.centroids_of(table) == [[0.1, 0.2], [0.3, 0.4]]
    gap = spark.createDataFrame([(0, [1.0]), (2, [2.0])], "label int, centroid array<double>")
    with pytest.raises(ValueError):
        kmeans.centroids_of(gap)


def test_upsert_last_write_wins(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "index long, name string")
    updates = spark.createDataFrame([(2, "old", 1), (2, "new", 2), (2, "new", 2), (4, "d", 1)],
                                    "index long, name string, seq long")
    once = upsert_by_key(table, updates)
    assert sorted(map(tuple, once.collect())) == [(1, "a"), (2, "new"), (4, "d")]
    twice = upsert_by_key(once, updates)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
