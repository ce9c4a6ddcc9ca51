"""Building the flat recipe catalog from the raw ingredient file and detail file.

The ingredient file is a ragged CSV: one recipe per line, the name first and then any
number of ingredients, with the line's position as the recipe key. The detail file
holds one row per recipe with Python-literal cells; its first cell names the line it
describes, as text. The catalog joins the two, drops rows without flavor scores or a
thumbnail and numbers the survivors densely.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import csv_record_fields, csv_record_status
from larder.operators.numbering import dense_index

# Detail-file cells the catalog uses, by position, with the names they get.
DETAIL_CELLS = {0: "ref", 1: "attributes", 4: "flavors", 6: "images", 7: "rating",
                12: "image_url", 13: "amounts"}


def parse_ingredient_lines(lines: DataFrame) -> DataFrame:
    """(row_no, line) -> (row_no, name, ingredient, status).

    status is 'blank' for empty or white-space lines, 'bad_quote' for a quoted field
    that is not closed (or is followed by anything but a comma), else 'ok'. name is
    field 0 and ingredient the other fields in order, blanks and repeats kept; both
    are null unless status is 'ok'. Lines of any width are read in full.
    """
    status = csv_record_status(F.col("line"))
    fields = csv_record_fields(F.col("line"))
    ok = F.col("status") == "ok"
    return (lines.select("row_no", "line", status.alias("status"))
                 .withColumn("_fields", F.when(ok, fields))
                 .select("row_no",
                         F.col("_fields")[0].alias("name"),
                         F.slice("_fields", 2, F.greatest(F.size("_fields") - 1, F.lit(0)))
                          .alias("ingredient"),
                         "status"))


def key_as_long(ref: Column) -> Column:
    """The long a text key names when it is written as plain decimal, else null.

    Comparing this long with a row number is the same as comparing the text with the
    row number's decimal text ('07' and ' 7' name nothing) but hashes and sorts faster.
    """
    key = ref.try_cast("long")
    return F.when(key.cast("string") == ref, key)


def join_details_to_lines(parsed: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join of detail rows to the parsed lines (status 'ok') their key names.

    A line named by k detail rows gives k rows. Detail cells are kept as they are.
    """
    good = parsed.where(F.col("status") == "ok").select("row_no", "name", "ingredient")
    d = details.select("line_no", key_as_long(F.col("ref")).alias("row_no"),
                       "attributes", "flavors", "images", "rating", "image_url", "amounts")
    return d.join(good, "row_no", "inner").select(
        "line_no", "row_no", "name", "ingredient", "attributes", "flavors", "images",
        "rating", "image_url", "amounts")


def has_cell(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def clean_joined_rows(joined: DataFrame) -> DataFrame:
    """Keep rows with a flavor cell and a thumbnail cell (no trimming)."""
    return joined.where(has_cell("flavors") & has_cell("images"))


def stage_counts(parsed: DataFrame, joined: DataFrame) -> DataFrame:
    """Rows left after each cleaning step, one aggregation pass per input."""
    line_counts = parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "ok").alias("parsed"))
    join_counts = joined.agg(
        F.count(F.lit(1)).alias("joined"),
        F.count_if(has_cell("flavors")).alias("has_flavor"),
        F.count_if(has_cell("flavors") & has_cell("images")).alias("has_image"))
    return (line_counts.unpivot([], ["lines", "parsed"], "stage", "rows")
            .unionByName(join_counts.unpivot([], ["joined", "has_flavor", "has_image"],
                                             "stage", "rows")))


def renumber(cleaned: DataFrame) -> DataFrame:
    """index = 0-based rank by (row_no, line_no); source_index = row_no."""
    return (dense_index(cleaned, ["row_no", "line_no"], name="index")
            .withColumn("source_index", F.col("row_no")))


@dataclass
class CatalogBuild:
    catalog: DataFrame
    counts: DataFrame
    rejects: DataFrame


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def flat_columns(numbered: DataFrame, *more: str) -> DataFrame:
    """The flat catalog's columns of numbered rows, and the columns named in ``more``."""
    return numbered.select(
        "index", "source_index", "name", "ingredient",
        _text("attributes").alias("course_cuisine"), _text("flavors").alias("flavor"),
        _text("images").alias("small_image"), _text("rating").alias("rating"),
        _text("image_url").alias("big_image"), _text("amounts").alias("ingredient_amount"), *more)


def build_catalog(lines: DataFrame, details: DataFrame) -> CatalogBuild:
    """Raw ingredient lines and detail rows to the clean, densely numbered catalog.

    Null detail cells become ''. Rejected lines are kept with their row number and
    parse status as the reason.
    """
    parsed = parse_ingredient_lines(lines)
    joined = join_details_to_lines(parsed, details)
    catalog = flat_columns(renumber(clean_joined_rows(joined)))
    rejects = (parsed.where(F.col("status") != "ok")
                     .select("row_no", F.col("status").alias("reason")))
    return CatalogBuild(catalog, stage_counts(parsed, joined), rejects)
