"""A catalog that grows by deliveries: files come in parts, and a recipe keeps its index for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.numbering import dense_index
from larder.plans import catalog as cat
from larder.session import materialize
from larder.sources.releases import has_release, publish_release, read_released

CATALOG, LINES, WAITING = "flat_catalog", "lines", "details_without_line"


def add_delivery(lines: DataFrame, details: DataFrame, place: str, delivery: int) -> None:
    """Add raw ingredient lines and detail rows to the catalog published in ``place``.

    A recipe is a pair of a line and a detail row that names it, whichever delivery each came
    with. So all readable lines are kept, since a later detail row may name any of them, and
    so are the detail rows whose line hasn't come yet. New recipes take the next free indexes,
    in line order, and are marked with ``delivery``. Lines (by row_no) and detail rows (by
    line_no) that came before are left out, so a repeated delivery adds nothing.
    """
    spark = lines.sparkSession
    new_lines = cat.parse_ingredient_lines(lines).where(F.col("status") == "ok")
    new_details = cat.clean_joined_rows(details.select(
        "line_no", "ref", "attributes", "flavors", "images", "rating", "image_url", "amounts"))
    published, first_free = None, 0
    if has_release(spark, place):
        published = read_released(spark, place, CATALOG)
        known_lines, waiting = read_released(spark, place, LINES), read_released(spark, place, WAITING)
        new_lines = known_lines.unionByName(new_lines.join(known_lines.select("row_no"), "row_no", "left_anti"))
        known = published.select("line_no").union(waiting.select("line_no"))
        new_details = waiting.unionByName(new_details.join(known, "line_no", "left_anti"))
        first_free = published.agg(F.coalesce(F.max("index") + 1, F.lit(0))).first()[0]
    all_lines, open_details = materialize(new_lines), materialize(new_details)
    numbered = dense_index(cat.join_details_to_lines(all_lines, open_details), ["row_no", "line_no"])
    added = (cat.flat_columns(numbered.withColumn("index", F.col("index") + first_free).withColumn("source_index", F.col("row_no")), "line_no")
                .withColumn("delivery", F.lit(delivery)))
    still_open = open_details.join(added.select("line_no"), "line_no", "left_anti")
    publish_release(place, {CATALOG: published.unionByName(added) if published else added, LINES: all_lines, WAITING: still_open})


def delivered_catalog(spark: SparkSession, place: str) -> DataFrame:
    """The flat catalog after the deliveries so far, each recipe with the one that added it."""
    return read_released(spark, place, CATALOG).drop("line_no")
