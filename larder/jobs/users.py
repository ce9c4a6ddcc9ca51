"""User jobs: taste profiles, feedback state, ratings, favourites and home cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.common import default_assignments, raw, recipes
from larder.operators import kmeans
from larder.plans import users as us
from larder.plans.reports import taste_match_report as match_report


def preference_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One six-axis taste vector per user who answered all six axes."""
    return us.preference_vectors(raw(spark, tables_dir, "star_answers"))


def latest_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current rating and favourite state per recipe."""
    return us.latest_feedback(raw(spark, tables_dir, "recipe_feedback"))


def rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and one-decimal average of each recipe's current ratings."""
    return us.rating_summary(latest_feedback(spark, tables_dir))


def favorites_page(spark: SparkSession, tables_dir: str, page: int = 0, size: int = 6) -> DataFrame:
    """One page of each user's favourite recipes, most recent first."""
    return us.favorites_page(latest_feedback(spark, tables_dir), recipes(spark, tables_dir),
                             page, size)


def home_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six best-rated recipes of each profiled user's taste cluster."""
    r = recipes(spark, tables_dir)
    return us.home_cards(preference_vectors(spark, tables_dir),
                         default_assignments(spark, tables_dir, r), r,
                         kmeans.default_centroids())


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct users per recipe."""
    return us.approx_distinct_raters(raw(spark, tables_dir, "recipe_feedback"))


def taste_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings that users of each taste cluster give inside and outside their own cluster."""
    r = recipes(spark, tables_dir)
    return match_report(raw(spark, tables_dir, "star_answers"), raw(spark, tables_dir, "recipe_feedback"), r,
                        default_assignments(spark, tables_dir, r), kmeans.default_centroids())
