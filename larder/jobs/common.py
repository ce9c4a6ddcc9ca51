"""Shared steps of the jobs: reading the raw tables and building the recipe tables.

Jobs take the folder holding the input tables; anything they write goes to a fresh
folder under the session's shared checkpoint root (see ``larder.session.work_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import kmeans
from larder.plans.catalog import CatalogBuild, build_catalog
from larder.plans.clustering import flavor_features
from larder.plans.records import load_catalog
from larder.session import materialize
from larder.tables import read_table


def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def catalog_build(spark: SparkSession, tables_dir: str) -> CatalogBuild:
    return build_catalog(raw(spark, tables_dir, "ingredient_lines"),
                         raw(spark, tables_dir, "recipe_details"))


def flat_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_build(spark, tables_dir).catalog


def recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed recipes table (decoded catalog), checkpointed for reuse."""
    return materialize(load_catalog(flat_catalog(spark, tables_dir)).recipes)


def features(spark: SparkSession, tables_dir: str, recipe_table: DataFrame | None = None) -> DataFrame:
    r = recipe_table if recipe_table is not None else recipes(spark, tables_dir)
    return flavor_features(r)


def default_assignments(spark: SparkSession, tables_dir: str,
                        recipe_table: DataFrame | None = None) -> DataFrame:
    """(index, label) of every recipe under the fixed default centroids."""
    return kmeans.assign(features(spark, tables_dir, recipe_table), kmeans.default_centroids())
