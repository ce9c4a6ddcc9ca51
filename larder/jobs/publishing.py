"""Jobs that publish what readers look up, each in a place where the next run replaces it whole.

Search terms and recipe pages are spread over folders, so that a lookup opens the folder
of its term or recipe alone; within a folder, rows are sorted for Parquet's statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs.common import raw, recipes
from larder.plans import publishing as pb
from larder.plans.users import latest_feedback, rating_summary
from larder.session import work_dir
from larder.sources.releases import publish_release, read_released

TERMS, DOCUMENTS, PAGES = "terms", "documents", "recipe_pages"

TERM_FOLDERS = 64
PAGES_PER_FOLDER = 1_000_000

# Named on reading, since a table without rows has no file that tells its columns.
TERMS_SCHEMA = "field string, mode string, term string, id long, rating int, folder int"
PAGES_SCHEMA = ("index long, name string, tags array<string>, big_image string, n long, avg_rating decimal(2,1), "
                "main_flavor string, ingredient array<string>, ingredient_amount array<string>, folder int")


def _term_folder(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_FOLDERS)).cast("int")


def _page_folder(index: Column) -> Column:
    return F.floor(index / F.lit(PAGES_PER_FOLDER)).cast("int")


def _sorted_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Ranges of rows in order, so that a term with very many recipes spans several tasks."""
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)


def publish_search_index(recipe_table: DataFrame, place: str) -> None:
    """Release the search documents, as JSON lines, and their term index in ``place``."""
    documents = pb.search_documents(recipe_table)
    terms = pb.term_index(documents).withColumn("folder", _term_folder(F.col("term")))
    publish_release(place, {DOCUMENTS: documents, TERMS: _sorted_by(terms, "folder", "term", "field", "mode", "id")},
                    {DOCUMENTS: {"format": "json", "ignoreNullFields": False}, TERMS: {"partitionBy": "folder"}})


def released_terms(spark: SparkSession, place: str, term: str | None = None) -> DataFrame:
    """The current term index, or the entries of one term (lower-cased) alone."""
    found = read_released(spark, place, TERMS, schema=TERMS_SCHEMA)
    if term is not None:
        wanted = F.lower(F.lit(term))
        found = found.where((F.col("folder") == _term_folder(wanted)) & (F.col("term") == wanted))
    return found.drop("folder")


def publish_pages(recipe_table: DataFrame, feedback: DataFrame, place: str) -> None:
    """Release every recipe's page in ``place``."""
    pages = pb.recipe_pages(recipe_table, rating_summary(latest_feedback(feedback)))
    publish_release(place, {PAGES: _sorted_by(pages.withColumn("folder", _page_folder(F.col("index"))), "index")},
                    {PAGES: {"partitionBy": "folder"}})


def released_pages(spark: SparkSession, place: str, index: int | None = None) -> DataFrame:
    """The current recipe pages, or one recipe's page alone."""
    found = read_released(spark, place, PAGES, schema=PAGES_SCHEMA)
    if index is not None:
        found = found.where((F.col("folder") == _page_folder(F.lit(index))) & (F.col("index") == index))
    return found.drop("folder")


def build_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search term of the catalog with the recipes that have it, as published."""
    place = work_dir(spark, "search-index")
    publish_search_index(recipes(spark, tables_dir), place)
    return released_terms(spark, place)


def publish_recipe_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recipe's page, as published."""
    place = work_dir(spark, "recipe-pages")
    publish_pages(recipes(spark, tables_dir), raw(spark, tables_dir, "recipe_feedback"), place)
    return released_pages(spark, place)


def ingredient_pairings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredients that recipes combine, and how much more often than chance."""
    return pb.ingredient_pairings(recipes(spark, tables_dir))
