"""What readers look up: search documents, the term index, recipe pages, ingredient pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import ingredient_terms, ingredient_tokens
from larder.operators.grouping import MAX_BROADCAST_ROWS, broadcast_if_small
from larder.plans.search import distinct_terms, ingredient_frequencies
from larder.schemas import FLAVOR_AXES

# How a field's values become terms: whole, or cut at everything but letters and digits.
TERM_MODES = {"exact": ingredient_terms, "token": ingredient_tokens}


def _tags(kind: str) -> Column:
    """A recipe's tags of one kind, as written; none without that key."""
    return F.coalesce(F.col("course_cuisine")[kind], F.array().cast("array<string>"))


def search_documents(recipes: DataFrame) -> DataFrame:
    """(id, ingredient, course, rating): what searches look at, one row per recipe."""
    return recipes.select(F.col("index").alias("id"), "ingredient", _tags("course").alias("course"), "rating")


def _entries(field: str, mode: str) -> Column:
    """A document's distinct terms in one field and mode, as (field, mode, term)."""
    values = F.coalesce(field, F.array().cast("array<string>"))
    terms = F.filter(TERM_MODES[mode](values), lambda t: t != "")
    return F.transform(terms, lambda t: F.struct(F.lit(field).alias("field"), F.lit(mode).alias("mode"), t.alias("term")))


def term_index(documents: DataFrame) -> DataFrame:
    """(field, mode, term, id, rating): each distinct lower-cased term of a recipe's ingredients
    and courses, in every mode. Null values and empty terms are left out.

    A recipe's terms are made distinct within its row, so listing them needs no shuffle.
    """
    every = F.concat(*[_entries(field, mode) for field in ("ingredient", "course") for mode in TERM_MODES])
    return documents.select("id", "rating", F.explode(every).alias("_e")).select("_e.*", "id", "rating")


def main_flavor(flavor: str = "flavor") -> Column:
    """Name of the axis with the highest score, the first of equal ones; null without scores."""
    scores = {axis: F.col(f"{flavor}.{axis}") for axis in FLAVOR_AXES}
    highest = F.greatest(*scores.values())
    return F.coalesce(*[F.when(score == highest, axis) for axis, score in scores.items()])


def recipe_pages(recipes: DataFrame, ratings: DataFrame) -> DataFrame:
    """What each recipe's page shows; ``ratings`` is the rating summary by source line.

    A recipe that nobody rated has n = 0 and no average. Ratings of lines that are not in
    the catalog are left out.
    """
    rated = ratings.withColumnRenamed("recipe_row", "source_index")
    return recipes.join(rated, "source_index", "left").select(
        "index", "name", F.concat(_tags("course"), _tags("cuisine")).alias("tags"), "big_image",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"), "avg_rating", main_flavor().alias("main_flavor"),
        "ingredient", "ingredient_amount")


def ingredient_pairings(recipes: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """(term, other, recipes, lift): every pair of ingredient terms that some recipe has both of.

    lift is how many times more recipes have both than if the two terms were spread
    independently over all recipes; above 1 they go together. term comes before other in
    code point order.

    Pairs are listed in two steps, term by term, so a recipe with very many ingredients
    never holds all its pairs in memory, and are counted before the shuffle.
    """
    total = recipes.count()
    firsts = (recipes.select(F.array_sort(distinct_terms()).alias("terms"))
                     .select("terms", F.posexplode("terms").alias("at", "term")))
    rest = F.slice("terms", F.col("at") + 2, F.size("terms"))
    pairs = (firsts.select("term", F.explode(rest).alias("other"))
                   .groupBy("term", "other").agg(F.count(F.lit(1)).alias("recipes")))
    counts = broadcast_if_small(ingredient_frequencies(recipes), max_broadcast)
    for side in ("term", "other"):
        pairs = pairs.join(counts.select(F.col("term").alias(side), F.col("recipes").cast("double").alias(f"_{side}")), side)
    lift = F.col("recipes") * F.lit(float(total)) / (F.col("_term") * F.col("_other"))
    return pairs.select("term", "other", "recipes", lift.alias("lift"))
