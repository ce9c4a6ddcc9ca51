"""Closest recipes, reports and seeded clusters on whole small tables, against plain Python."""

import datetime as dt
import json

import numpy as np
import pytest
from compare import duck, sql_text

import brute
from larder.jobs.common import features
from larder.operators import kmeans

CENTROIDS = [[0.75 if a == j else 0.25 for a in range(6)] for j in range(6)]


@pytest.fixture(scope="module")
def world(sf_small):
    con = duck(sf_small)
    rel = con.sql(sql_text("flat_catalog"))
    recipes = brute.load_catalog([dict(zip(rel.columns, r)) for r in rel.fetchall()])
    terms = {(b, k): list(t) for b, k, t in con.sql(sql_text("photo_terms")).fetchall()}
    bodies = [b for (b,) in con.sql("SELECT body FROM upload_notices").fetchall()]
    return con, recipes, terms, brute.upload_keys(bodies)


def vectors(recipes):
    """Float32 features by index, of recipes that have all six scores."""
    out = {i: [float(np.float32(x)) for x in (r["flavor"][a] for a in brute.AXES) if x is not None] for i, r in recipes.items()}
    return {i: f for i, f in out.items() if len(f) == 6}


def seeded_clusters(points, k=6, seed=0):
    """(centroids, labels) by the rule that the job follows, with exact sums left to numpy."""
    order = sorted(points, key=lambda i: (brute.h(str(seed), i), i))
    centroids = [list(f) for f in list(dict.fromkeys(tuple(points[i]) for i in order))[:k]]
    labels = None
    while True:
        now = {i: brute.nearest(f, centroids) for i, f in points.items()}
        if now == labels:
            return centroids, labels
        labels = now
        for j in range(len(centroids)):
            members = [points[i] for i in points if labels[i] == j]
            centroids[j] = np.mean(members, axis=0).tolist() if members else centroids[j]


def test_seeded_fit_ignores_partitioning(spark, sf_small):
    table = features(spark, sf_small).persist()
    one, many = (kmeans.fit_from_seed(table.repartition(n), 4, seed=3) for n in (1, 13))
    assert one == many and sum(one.sizes) == table.count()
    table.unpersist()


def test_seeded_fit_with_few_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [0.0, 1.0])], "index long, features array<float>")
    fitted = kmeans.fit_from_seed(rows, 6)
    assert sorted(zip(fitted.centroids, fitted.sizes)) == [([0.0, 1.0], 1), ([0.5, 0.5], 2)]
    assert kmeans.fit_from_seed(rows.limit(0), 6).centroids == []
