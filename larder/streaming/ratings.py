"""Streaming state for the rating summary: the latest rating per (user, recipe).

Feedback files may arrive in any order, so a rating can be superseded by an older
file arriving later, or never. The stream keeps, per (user, recipe), the rating row
with the highest (given_at, feedback_id) seen so far, as a native streaming
aggregation: the state lives in Spark's state store on the JVM, each micro-batch is
reduced map-side before it reaches the state, and keys are (user, recipe) pairs, so
a recipe with a large share of the feedback is spread over many keys and tasks.
Exact repeats never change a maximum, so they change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_ratings(feedback: DataFrame) -> DataFrame:
    """Streaming (user_id, recipe_row, latest): the winning rating row per pair.

    ``latest`` is the struct (given_at, feedback_id, stars) of the newest row that
    sets a rating (stars 1..5); struct ordering compares given_at, then feedback_id.
    """
    rates = feedback.where(F.col("stars").between(1, 5))
    latest = F.max(F.struct("given_at", "feedback_id", F.col("stars").cast("long").alias("stars")))
    return rates.groupBy("user_id", "recipe_row").agg(latest.alias("latest"))


def summary_of(current: DataFrame) -> DataFrame:
    """(recipe_row, n, total) over a table of current ratings per (user, recipe).

    A partial aggregation: every task reduces its pairs to one row per recipe before
    the shuffle, so the popular recipe costs one row per task, not one per user.
    """
    return current.groupBy("recipe_row").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum("latest.stars").alias("total"))
