"""Catalog jobs: parse, join, clean, number, export and decode the recipe catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs.common import catalog_build, flat_catalog, raw, recipes
from larder.operators.grouping import page
from larder.plans import catalog as cat
from larder.plans import records as rec
from larder.plans import users
from larder.session import work_dir
from larder.sources.csv_files import read_catalog_export, write_catalog_csv
from larder.sources.tables import save_table_version


def parse_ingredient_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw ingredient line split into name, ordered ingredient list and status."""
    return cat.parse_ingredient_lines(raw(spark, tables_dir, "ingredient_lines"))


def join_details_to_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows paired with the parsed line their text key names."""
    parsed = cat.parse_ingredient_lines(raw(spark, tables_dir, "ingredient_lines"))
    return cat.join_details_to_lines(parsed, raw(spark, tables_dir, "recipe_details"))


def clean_joined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows that have both a flavor cell and a thumbnail cell."""
    return cat.clean_joined_rows(join_details_to_lines(spark, tables_dir)).select("line_no", "row_no")


def catalog_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each cleaning step."""
    return catalog_build(spark, tables_dir).counts


def renumber_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows numbered densely from zero by (row_no, line_no)."""
    cleaned = cat.clean_joined_rows(join_details_to_lines(spark, tables_dir))
    return cat.renumber(cleaned).select("index", "source_index", "line_no")


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean flat catalog; writes it as CSV with its stage counts and rejects."""
    built = catalog_build(spark, tables_dir)
    out = work_dir(spark, "catalog")
    write_catalog_csv(built.catalog, f"{out}/catalog_csv")
    built.counts.write.parquet(f"{out}/stage_counts")
    built.rejects.write.parquet(f"{out}/rejected_lines")
    return built.catalog


def export_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flat catalog as headerless CSV and read it back."""
    path = f"{work_dir(spark, 'catalog-export')}/catalog_csv"
    write_catalog_csv(flat_catalog(spark, tables_dir), path)
    return read_catalog_export(spark, path)


def encode_list_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed ingredient list written as JSON text (also a Python literal)."""
    parsed = cat.parse_ingredient_lines(raw(spark, tables_dir, "ingredient_lines"))
    return (parsed.where(F.col("status") == "ok")
                  .select("row_no", F.to_json("ingredient").alias("ingredient_text")))


def load_catalog(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Typed recipe records; updates the recipes table in ``place`` (a new folder if none is
    given), where a record replaces any with the same index, and writes the rejects."""
    loaded = rec.load_catalog(flat_catalog(spark, tables_dir))
    out = place or work_dir(spark, "recipes")
    table = save_table_version(loaded.recipes, f"{out}/recipes", key="index")
    save_table_version(loaded.rejects, f"{out}/rejects")
    return table


def decode_list_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The amount-list literal of every detail row as an array of strings."""
    d = raw(spark, tables_dir, "recipe_details")
    dec = rec.decode_detail_cells(d, "attributes", "flavors", "images", "amounts")
    return dec.select("line_no", "amount", F.col("amount").isNotNull().alias("ok"))


def decode_detail_dicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute, flavor and image dict literals as a map, a struct and a map."""
    d = raw(spark, tables_dir, "recipe_details")
    dec = rec.decode_detail_cells(d, "attributes", "flavors", "images", "amounts")
    return dec.select("line_no", "course_cuisine", "flavor", "images_map")


def validate_detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed key and rating and the first reason a detail row cannot be used;
    rows with a reason are written to a quarantine table."""
    d = raw(spark, tables_dir, "recipe_details")
    checked = rec.validate_details(d)
    checked.where(F.col("reason").isNotNull()).write.parquet(
        f"{work_dir(spark, 'detail-quarantine')}/quarantine")
    return checked.select("line_no", "ref_key", "rating_value", "reason")


def thumbnail_and_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 90-pixel thumbnail, course list and cuisine list of each detail row."""
    d = raw(spark, tables_dir, "recipe_details")
    dec = rec.decode_detail_cells(d, "attributes", "flavors", "images", "amounts")
    return dec.select(
        "line_no", F.try_element_at("images_map", F.lit("90")).alias("thumbnail"),
        F.try_element_at("course_cuisine", F.lit("course")).alias("course"),
        F.try_element_at("course_cuisine", F.lit("cuisine")).alias("cuisine"))


def flavor_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six flavor scores of every recipe as decimal(38,18)."""
    return rec.flavor_decimals(recipes(spark, tables_dir))


def recipes_by_key(spark: SparkSession, tables_dir: str, keys: list[int] | None = None) -> DataFrame:
    """Whole records for a list of keys (default: 0, 5, 7, the last and one past it)."""
    r = recipes(spark, tables_dir)
    if keys is None:
        n = r.count()
        keys = [0, 5, 7, n - 1, n + 100]
    return r.where(F.col("index").isin(sorted(set(keys))))


def catalog_page(spark: SparkSession, tables_dir: str, offset: int = 0, size: int = 5) -> DataFrame:
    """One page of the catalog in key order."""
    return page(recipes(spark, tables_dir), [F.col("index")], offset, size)


def append_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form submissions added to the catalog under new keys; writes the new table."""
    extended = users.append_submissions(recipes(spark, tables_dir), raw(spark, tables_dir, "recipe_submissions"))
    return save_table_version(extended, f"{work_dir(spark, 'recipes-extended')}/recipes",
                              key="index")

