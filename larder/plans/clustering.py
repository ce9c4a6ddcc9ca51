"""Flavor clustering of the catalog: features, k-means, assignments and summaries.

Every recipe with six flavor scores gets a float32 feature vector in the order
sweet, meaty, salty, bitter, sour, piquant. k-means groups the recipes, each recipe
is labelled with its nearest centroid, and the model, centroid table, sizes and
label-partitioned assignments are published for the recommendation jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import kmeans
from larder.operators.numbering import dense_index, number_in_file_order
from larder.sources.csv_files import whole_number
from larder.schemas import FLAVOR_AXES


def flavor_features(recipes: DataFrame) -> DataFrame:
    """(index, features array<float>) for recipes whose six scores are all present."""
    vals = [F.col(f"flavor.{a}") for a in FLAVOR_AXES]
    complete = F.lit(True)
    for v in vals:
        complete = complete & v.isNotNull()
    return (recipes.where(F.col("flavor").isNotNull() & complete)
                   .select("index", F.array(*[v.cast("float") for v in vals]).alias("features")))


def feature_matrix_shape(features: DataFrame, column: str = "features") -> DataFrame:
    """(rows, min_dim, max_dim) of a feature matrix, in one aggregation."""
    n = F.size(column)
    return features.agg(F.count(F.lit(1)).alias("rows"),
                        F.min(n).cast("int").alias("min_dim"),
                        F.max(n).cast("int").alias("max_dim"))


@dataclass
class Clustering:
    model: KMeansModel
    centroids: list[list[float]]
    centroid_table: DataFrame
    assignments: DataFrame
    sizes: DataFrame


def cluster(features: DataFrame, k: int = 6, seed: int = 0, key: str = "index",
            column: str = "features", places: int | None = 9) -> Clustering:
    """Fit k-means and label every row with its nearest published centroid."""
    model = kmeans.fit(features, k, seed, column)
    centroids = kmeans.model_centroids(model)
    table = kmeans.centroid_frame(features.sparkSession, centroids)
    labels = kmeans.assign(features, centroids, key, column, places=places)
    return Clustering(model, centroids, table, labels, kmeans.cluster_sizes(labels, k))


def publish_assignments(assignments: DataFrame, path: str) -> DataFrame:
    """Write (index, label) split into one folder per label, replacing any earlier
    publication, and return the published rows. Reading one label prunes to its
    folder. Rebalancing keeps small clusters in one file and splits large ones over
    many tasks."""
    (assignments.select("index", "label").hint("rebalance", "label")
                .write.mode("overwrite").partitionBy("label").parquet(path))
    spark = assignments.sparkSession
    return spark.read.parquet(path).select("index", F.col("label").cast("int"))


def cluster_members(published: DataFrame, label: int) -> DataFrame:
    """Members of one cluster; on a label-partitioned table this reads one folder."""
    return published.where(F.col("label") == label).select("index")


def save_clustering(result: Clustering, out_dir: str) -> None:
    """Persist the model, centroid table, sizes and label-partitioned assignments."""
    result.model.write().overwrite().save(f"{out_dir}/model")
    result.centroid_table.write.mode("overwrite").parquet(f"{out_dir}/centroids")
    result.sizes.write.mode("overwrite").parquet(f"{out_dir}/sizes")
    publish_assignments(result.assignments, f"{out_dir}/assignments")


def cluster_profile(assignments: DataFrame, recipes: DataFrame) -> DataFrame:
    """(label, n, mean_features, avg_rating) per cluster having members."""
    feats = flavor_features(recipes)
    joined = (assignments.join(feats, "index")
                         .join(recipes.select("index", "rating"), "index"))
    aggs = [F.avg(F.col("features")[i].cast("double")).alias(a)
            for i, a in enumerate(FLAVOR_AXES)]
    return (joined.groupBy("label")
                  .agg(F.count(F.lit(1)).alias("n"), *aggs,
                       F.avg(F.col("rating").cast("double")).alias("avg_rating"))
                  .select("label", "n", F.array(*[F.col(a) for a in FLAVOR_AXES])
                          .alias("mean_features"), "avg_rating"))


def cost_by_k(features: DataFrame, ks=range(2, 11), seed: int = 0) -> DataFrame:
    """(k, cost, smallest_cluster): within-cluster sum of squared distances per k.

    All fits share their passes over the features.
    """
    fits = kmeans.fit_many(features, list(ks), seed)
    rows = [(len(f.sizes), f.cost, min(f.sizes)) for f in fits]
    return features.sparkSession.createDataFrame(
        rows, "k int, cost double, smallest_cluster long")


def pair_labels_by_position(spark: SparkSession, labels_path: str, features: DataFrame) -> DataFrame:
    """Attach keyless per-line labels to recipes: line i (0-based across the files in
    name order) belongs to the i-th recipe by index among ``features`` rows.

    Both sides are numbered without a single-task window and joined on position.
    """
    lines = number_in_file_order(spark.read.text(labels_path).withColumnRenamed("value", "line"))
    labels = lines.select("position", whole_number(F.col("line")).alias("label"))
    ranks = dense_index(features.select("index"), ["index"], name="position")
    return ranks.join(labels, "position").select("index", "label")
