"""The catalog as later jobs find it: released tables under fixed names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import kmeans
from larder.plans.catalog import build_catalog
from larder.plans.clustering import flavor_features
from larder.plans.records import load_catalog
from larder.session import materialize
from larder.sources.releases import publish_release, read_released

RECIPES, REJECTS, LABELS = "recipes", "rejected_rows", "cluster_labels"


def release_catalog(lines: DataFrame, details: DataFrame, place: str, centroids=None) -> None:
    """Build recipes, rejected rows and cluster labels from the raw files and release them in ``place``.

    All three replace the earlier release's at once and whole: recipes are numbered afresh
    in every release, so nothing of an earlier one may stay beside them.
    """
    loaded = load_catalog(materialize(build_catalog(lines, details).catalog))
    recipes = materialize(loaded.recipes)
    labels = kmeans.assign(flavor_features(recipes), centroids or kmeans.default_centroids())
    publish_release(place, {RECIPES: recipes, REJECTS: loaded.rejects, LABELS: labels})


def released_recipes(spark: SparkSession, place: str) -> DataFrame:
    """(index, source_index, name, rating, label) of the current release; label is null for
    a recipe without flavor scores."""
    recipes = read_released(spark, place, RECIPES).select("index", "source_index", "name", "rating")
    return recipes.join(read_released(spark, place, LABELS), "index", "left")
