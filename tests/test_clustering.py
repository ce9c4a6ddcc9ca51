import random

import numpy as np
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

import brute
from larder.operators import kmeans
from larder.plans import clustering as cl


def _planted(spark, n_per=60, seed=3):
    rnd = random.Random(seed)
    rows, truth = [], {}
    centers = kmeans.default_centroids()
    i = 0
    for j, c in enumerate(centers):
        for _ in range(n_per):
            rows.append((i, [float(x + rnd.uniform(-0.05, 0.05)) for x in c]))
            truth[i] = j
            i += 1
    df = spark.createDataFrame(rows, "index long, features array<float>")
    return df, truth


def test_planted_clusters_recovered(spark):
    df, truth = _planted(spark)
    result = cl.cluster(df, k=6, seed=1)
    got = {r["index"]: r["label"] for r in result.assignments.collect()}
    # every planted group maps to exactly one label, and labels are distinct
    mapping = {}
    for i, j in truth.items():
        mapping.setdefault(j, set()).add(got[i])
    assert all(len(v) == 1 for v in mapping.values())
    assert len({next(iter(v)) for v in mapping.values()}) == 6
    # each centroid is the mean of its members
    means = {r["label"]: r["mean"] for r in kmeans.member_means(df, result.assignments).collect()}
    for label, c in enumerate(result.centroids):
        assert all(abs(a - b) < 1e-3 for a, b in zip(c, means[label]))
    sizes = {r["label"]: r["n"] for r in result.sizes.collect()}
    assert sum(sizes.values()) == df.count()


def test_model_reload_gives_same_labels(spark, scratch):
    df, _ = _planted(spark, 30)
    model = kmeans.fit(df, 6, 0)
    model.write().save(f"{scratch}/model")
    before = {r["index"]: r["label"] for r in kmeans.model_labels(model, df).collect()}
    again = KMeansModel.load(f"{scratch}/model")
    after = {r["index"]: r["label"] for r in kmeans.model_labels(again, df).collect()}
    assert before == after
    assert kmeans.model_centroids(again) == kmeans.model_centroids(model)


def test_sizes_include_empty_clusters(spark):
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 4)], "index long, label int")
    assert sorted((r["label"], r["n"]) for r in kmeans.cluster_sizes(labels, 6).collect()) == \
        [(0, 0), (1, 2), (2, 0), (3, 0), (4, 1), (5, 0)]


def test_publish_replaces_earlier_run(spark, scratch):
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 4)], "index long, label int")
    cl.publish_assignments(labels, f"{scratch}/a")
    back = cl.publish_assignments(labels, f"{scratch}/a")
    assert sorted(map(tuple, back.collect())) == [(0, 1), (1, 1), (2, 4)]
    assert [r["index"] for r in cl.cluster_members(back, 4).collect()] == [2]


def test_feature_shape(spark):
    df = spark.createDataFrame([(0, [1.0] * 6), (1, [1.0] * 5)], "index long, features array<float>")
    row = cl.feature_matrix_shape(df).first()
    assert (row["rows"], row["min_dim"], row["max_dim"]) == (2, 5, 6)


def test_wide_vector_laws(spark, sf_small):
    emb = spark.read.parquet(f"{sf_small}/embeddings.parquet")
    ok = (F.size("embedding") == 64) & F.forall("embedding", lambda x: x.isNotNull())
    feats = emb.where(ok).select("vec_id", F.col("embedding").alias("features"))
    result = cl.cluster(feats, k=6, seed=0, key="vec_id", places=None)
    cents = np.array(result.centroids, dtype=np.float64)
    rows = feats.collect()
    x = np.array([r["features"] for r in rows], dtype=np.float64)
    labels = {r["vec_id"]: r["label"] for r in result.assignments.collect()}
    got = np.array([labels[r["vec_id"]] for r in rows])
    d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    assert np.array_equal(got, d.argmin(axis=1))
    for j in range(6):
        members = x[got == j]
        assert len(members) > 0
        assert np.all(np.abs(members.mean(axis=0) - cents[j]) < 1e-3), j
