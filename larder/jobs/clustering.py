"""Clustering jobs: features, k-means fits, assignments, sizes and exports."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs.common import default_assignments, features, raw, recipes
from larder.jobs.releases import LABELS
from larder.operators import kmeans
from larder.plans import clustering as cl
from larder.session import materialize, work_dir
from larder.sources.csv_files import read_feature_csv, write_feature_csv, write_label_csv
from larder.sources.releases import publish_release, read_released

CLUSTERS = "clusters"


def flavor_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-wide float flavor vector of every recipe."""
    return features(spark, tables_dir)


def feature_matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and width of the training matrix."""
    return cl.feature_matrix_shape(features(spark, tables_dir))


def cluster_catalog(spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 0,
                    place: str | None = None) -> DataFrame:
    """Cluster every recipe by flavor; publishes model, centroids, sizes and
    label-partitioned assignments, in ``place`` instead of an earlier run's or in a new folder."""
    feats = materialize(features(spark, tables_dir))
    result = cl.cluster(feats, k, seed)
    out = place or work_dir(spark, "clusters")
    cl.save_clustering(result, out)
    return spark.read.parquet(f"{out}/assignments").select("index", F.col("label").cast("int"))


def publish_seeded_clusters(feats: DataFrame, place: str, k: int = 6, seed: int = 0) -> None:
    """Fit clusters that depend on the recipes and the seed alone, and release the model
    (centroid and size per label) together with every recipe's label in ``place``."""
    spark = feats.sparkSession
    fitted = kmeans.fit_from_seed(feats, k, seed)
    rows = [(label, n, centroid) for label, (n, centroid) in enumerate(zip(fitted.sizes, fitted.centroids))]
    model = spark.createDataFrame(rows, "label int, n long, centroid array<double>")
    labels = (kmeans.assign(feats, fitted.centroids) if rows
              else spark.createDataFrame([], "index long, label int"))
    publish_release(place, {CLUSTERS: model, LABELS: labels})


def cluster_catalog_fixed_seed(spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 0) -> DataFrame:
    """Sizes and centroids of the flavor clusters from a seeded start, the same in every run;
    model and labels are released for later jobs."""
    place = work_dir(spark, "seeded-clusters")
    publish_seeded_clusters(materialize(features(spark, tables_dir)), place, k, seed)
    return read_released(spark, place, CLUSTERS)


def fit_kmeans(spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 0) -> DataFrame:
    """Fit six-cluster k-means on the flavor vectors; saves the model and returns its
    centroid table."""
    model = kmeans.fit(materialize(features(spark, tables_dir)), k, seed)
    model.write().save(f"{work_dir(spark, 'kmeans-model')}/model")
    return kmeans.centroid_frame(spark, kmeans.model_centroids(model))


def centroid_table(spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 0) -> DataFrame:
    """The centres of a saved model as (label, centroid)."""
    path = f"{work_dir(spark, 'kmeans-model')}/model"
    kmeans.fit(materialize(features(spark, tables_dir)), k, seed).write().save(path)
    return kmeans.centroid_frame(spark, kmeans.model_centroids(KMeansModel.load(path)))


def persist_model(spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 0) -> DataFrame:
    """Labels from a fitted model and from the same model saved and loaded again."""
    feats = materialize(features(spark, tables_dir))
    model = kmeans.fit(feats, k, seed)
    path = f"{work_dir(spark, 'kmeans-model')}/model"
    model.write().save(path)
    before = kmeans.model_labels(model, feats, label="label_before")
    after = kmeans.model_labels(KMeansModel.load(path), feats, label="label_after")
    return before.join(after, "index")


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recipe labelled with its nearest default centroid."""
    return default_assignments(spark, tables_dir)


def cluster_sizes(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Recipes per cluster, zeros included."""
    return kmeans.cluster_sizes(default_assignments(spark, tables_dir), k)


def publish_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments written to a label-partitioned folder (twice, to show the second
    run replaces the first) and read back."""
    path = f"{work_dir(spark, 'assignments')}/assignments"
    labels = materialize(default_assignments(spark, tables_dir))
    cl.publish_assignments(labels, path)
    return cl.publish_assignments(labels, path)


def cluster_members(spark: SparkSession, tables_dir: str, label: int = 0) -> DataFrame:
    """The recipes of one cluster, read from the published assignments."""
    path = f"{work_dir(spark, 'assignments')}/assignments"
    published = cl.publish_assignments(default_assignments(spark, tables_dir), path)
    return cl.cluster_members(published, label)


def export_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training matrix written as headerless CSV in catalog order and read back."""
    path = f"{work_dir(spark, 'features')}/features_csv"
    write_feature_csv(features(spark, tables_dir), path)
    rows, _ = read_feature_csv(spark, path, 6)
    return rows


def export_cluster_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments written as index,label lines with float labels and read back."""
    path = f"{work_dir(spark, 'labels')}/labels_csv"
    write_label_csv(default_assignments(spark, tables_dir), path)
    return spark.read.schema("index long, label_text string").csv(path)


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mean flavor vector and mean rating of every default cluster."""
    r = recipes(spark, tables_dir)
    return cl.cluster_profile(default_assignments(spark, tables_dir, r), r)


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster cost of k-means fits for k = 2..10, to choose k."""
    return cl.cost_by_k(materialize(features(spark, tables_dir)))


def cluster_wide_vectors(spark: SparkSession, tables_dir: str, k: int = 6,
                         seed: int = 0) -> DataFrame:
    """k-means over the 64-wide embedding vectors; writes the centroid table."""
    emb = raw(spark, tables_dir, "embeddings")
    dim = 64
    ok = (F.size("embedding") == dim) & F.forall("embedding", lambda x: x.isNotNull())
    feats = materialize(emb.where(ok).select("vec_id", F.col("embedding").alias("features")))
    result = cl.cluster(feats, k, seed, key="vec_id", places=None)
    result.centroid_table.write.parquet(f"{work_dir(spark, 'wide-centroids')}/centroids")
    return result.assignments.withColumnRenamed("label", "cluster")
