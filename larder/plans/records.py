"""Typed recipe records: decoding the flat catalog and maintaining the recipes table.

The flat catalog holds Python-literal text cells. Decoding turns them into a map of
course and cuisine lists, a struct of six flavor scores, the 90-pixel thumbnail and a
list of amount lines. Rows with a cell that fails to decode are set aside with the
column and the reason instead of stopping the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.literals import decode_literal_columns
from larder.functions.text import strip_outer_quotes
from larder.schemas import FLAVOR_AXES, RECIPE_COLUMNS

_DIGITS = r"\A[0-9]+\z"  # $ would also match before a final line break


def digits_as_int(text: Column) -> Column:
    """An int for text made only of ASCII digits, leading zeros allowed ('4.0', ''
    and ' 4' give null, as does a value too large for an int)."""
    return F.when(text.rlike(_DIGITS), text.try_cast("int"))


def digits_as_long(text: Column) -> Column:
    """A long for text made only of ASCII digits, leading zeros allowed."""
    return F.when(text.rlike(_DIGITS), text.try_cast("long"))


def decode_detail_cells(df: DataFrame, attributes: str, flavors: str, images: str,
                        amounts: str) -> DataFrame:
    """Add decoded columns course_cuisine (map), flavor (struct), images_map (map) and
    amount (list) from the four literal cells; surrounding double quotes are stripped
    from the dict cells first. Undecodable cells give null in their column only."""
    return decode_literal_columns(df, {
        "course_cuisine": (strip_outer_quotes(F.col(attributes)), "list_map"),
        "flavor": (strip_outer_quotes(F.col(flavors)), "flavor"),
        "images_map": (strip_outer_quotes(F.col(images)), "str_map"),
        "amount": (F.col(amounts), "str_list"),
    })


@dataclass
class LoadedCatalog:
    recipes: DataFrame
    rejects: DataFrame


def load_catalog(flat: DataFrame) -> LoadedCatalog:
    """Flat catalog rows to typed recipe records keyed by index, plus rejects.

    A row is rejected (index, column, reason) for the first cell that fails:
    course_cuisine, flavor or small_image not a literal of the expected shape,
    small_image without key '90', rating not an integer, ingredient_amount not a list.
    """
    dec = decode_detail_cells(flat, "course_cuisine", "flavor", "small_image",
                              "ingredient_amount")
    dec = dec.withColumn("rating_value", digits_as_int(F.col("rating")))
    thumb = F.col("images_map")["90"]
    checks = [
        ("course_cuisine", F.col("course_cuisine").isNull(), "bad_literal"),
        ("flavor", F.col("flavor").isNull(), "bad_literal"),
        ("small_image", F.col("images_map").isNull(), "bad_literal"),
        ("small_image", ~F.map_contains_key("images_map", "90"), "no_thumbnail"),
        ("rating", F.col("rating_value").isNull(), "bad_rating"),
        ("ingredient_amount", F.col("amount").isNull(), "bad_literal"),
    ]
    column = F.lit(None).cast("string")
    reason = F.lit(None).cast("string")
    for col_name, failed, why in reversed(checks):
        column = F.when(failed, F.lit(col_name)).otherwise(column)
        reason = F.when(failed, F.lit(why)).otherwise(reason)
    dec = dec.withColumn("_reject_column", column).withColumn("_reject_reason", reason)
    recipes = (dec.where(F.col("_reject_reason").isNull())
                  .select("index", "source_index", "name", "ingredient", "course_cuisine",
                          "flavor", thumb.alias("small_image"),
                          F.col("rating_value").alias("rating"), "big_image",
                          F.col("amount").alias("ingredient_amount")))
    rejects = (dec.where(F.col("_reject_reason").isNotNull())
                  .select("index", F.col("_reject_column").alias("column"),
                          F.col("_reject_reason").alias("reason")))
    return LoadedCatalog(recipes.select(*RECIPE_COLUMNS), rejects)


def validate_details(details: DataFrame) -> DataFrame:
    """Typed key and rating of every detail row and the first reason it cannot enter
    the catalog: bad_ref, no_flavor, no_image, bad_rating, bad_literal (a literal
    cell that does not decode), no_thumbnail; null when the row is usable."""
    dec = decode_detail_cells(details, "attributes", "flavors", "images", "amounts")
    dec = (dec.withColumn("ref_key", digits_as_long(F.col("ref")))
              .withColumn("rating_value", digits_as_int(F.col("rating"))))

    def empty(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    undecodable = (F.col("course_cuisine").isNull() | F.col("flavor").isNull()
                   | F.col("images_map").isNull() | F.col("amount").isNull())
    reason = (F.when(F.col("ref_key").isNull(), "bad_ref")
               .when(empty("flavors"), "no_flavor")
               .when(empty("images"), "no_image")
               .when(F.col("rating_value").isNull(), "bad_rating")
               .when(undecodable, "bad_literal")
               .when(~F.map_contains_key("images_map", "90"), "no_thumbnail"))
    return dec.withColumn("reason", reason)


def flavor_decimals(recipes: DataFrame) -> DataFrame:
    """Six flavor doubles as decimal(38,18), from their shortest round-trip text.

    Casting the double's text (Java prints the shortest digits that read back as the
    same double) to decimal rounds half up beyond 18 places.
    """
    return recipes.select("index", *[
        F.col(f"flavor.{a}").cast("string").cast("decimal(38,18)").alias(a)
        for a in FLAVOR_AXES])


def upsert_by_key(table: DataFrame, updates: DataFrame, key: str = "index",
                  order: str = "seq") -> DataFrame:
    """Replace whole records by key; per key the update with the highest ``order`` wins.

    The winner per key is picked with ``max_by``, a partial aggregation, so a key with
    many updates is reduced on the map side. Applying the same updates again leaves
    the result unchanged.
    """
    cols = [c for c in table.columns]
    latest = (updates.groupBy(key)
                     .agg(F.max_by(F.struct(*[c for c in cols if c != key]), F.col(order))
                          .alias("_rec"))
                     .select(key, "_rec.*"))
    kept = table.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.select(*cols))
