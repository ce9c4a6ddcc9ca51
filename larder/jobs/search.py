"""Photo search jobs: vocabulary, labels, matching, ranking and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs.common import raw, recipes
from larder.operators.containment import match_all_terms
from larder.operators.grouping import rating_order, top_k
from larder.plans import reports
from larder.plans import search as se
from larder.plans.search import PHOTO
from larder.session import work_dir
from larder.sources.notices import upload_records

DEFAULT_TERMS = ["tomato", "onion"]


def _photo_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.photo_terms(raw(spark, tables_dir, "image_labels"),
                          raw(spark, tables_dir, "vocab_files"))


def _search(spark: SparkSession, tables_dir: str, mode: str = "token") -> se.PhotoSearch:
    return se.plan_photo_search(_photo_terms(spark, tables_dir), recipes(spark, tables_dir), mode)


def split_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comma-separated piece of each vocabulary file, verbatim."""
    return se.split_vocabulary(raw(spark, tables_dir, "vocab_files"))


def distinct_vocabulary(spark: SparkSession, tables_dir: str, file_id: int = 3) -> DataFrame:
    """The clean lower-case term set of one vocabulary file."""
    return se.distinct_vocabulary(raw(spark, tables_dir, "vocab_files"), file_id)


def merge_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The union of the term sets of every vocabulary file version.

    Cleaning is row by row, so the union of the per-file term sets is the clean term
    set of all files' pieces: one scan and one distinct, however many versions exist.
    """
    return se.vocabulary(raw(spark, tables_dir, "vocab_files"))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary derived from the catalog's ingredients; written as one
    comma-separated text file."""
    terms = se.catalog_terms(recipes(spark, tables_dir))
    se.write_vocabulary(terms, f"{work_dir(spark, 'vocabulary')}/vocabulary")
    return terms


def ingredient_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many recipes use each (trimmed, lower-cased) ingredient term."""
    return se.ingredient_frequencies(recipes(spark, tables_dir))


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipes, rated recipes and mean rating per course and cuisine tag."""
    return se.tag_counts(recipes(spark, tables_dir))


def confident_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each photo's most confident labels at or above the threshold."""
    return se.confident_labels(raw(spark, tables_dir, "image_labels"))


def known_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confident labels that name a vocabulary term."""
    conf = se.confident_labels(raw(spark, tables_dir, "image_labels"))
    return se.known_labels(conf, se.vocabulary(raw(spark, tables_dir, "vocab_files")))


def collect_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each photo's recognised terms as one ordered list."""
    return _photo_terms(spark, tables_dir)


def best_rated_with_terms(spark: SparkSession, tables_dir: str, terms=None,
                          mode: str = "exact", k: int = 5) -> DataFrame:
    """The five best-rated recipes containing both tomato and onion."""
    found = match_all_terms(recipes(spark, tables_dir), terms or DEFAULT_TERMS, mode)
    best = top_k(found, rating_order(), k)
    return best.select("rank", "index", "name", "small_image", se.cuisine().alias("cuisine"))


def recipes_with_all_terms(spark: SparkSession, tables_dir: str, terms=None,
                           mode: str = "token") -> DataFrame:
    """Every recipe containing all of the given terms."""
    found = match_all_terms(recipes(spark, tables_dir), terms or DEFAULT_TERMS, mode)
    return found.select("index", "name", "rating")


def recipes_with_terms_and_course(spark: SparkSession, tables_dir: str, terms=None,
                                  course: str = "Main Dishes", mode: str = "token") -> DataFrame:
    """Recipes containing all given terms that also match a course name."""
    r = recipes(spark, tables_dir).where(se.course_matches(course, mode))
    return match_all_terms(r, terms or ["tomato"], mode).select("index", "name", "rating")


def match_all_requests(spark: SparkSession, tables_dir: str, mode: str = "token") -> DataFrame:
    """Every (photo, recipe) pair where the recipe holds all the photo's terms."""
    return se.all_matches(_photo_terms(spark, tables_dir), recipes(spark, tables_dir), mode)


def hit_counts(spark: SparkSession, tables_dir: str, mode: str = "token") -> DataFrame:
    """Matching recipes per photo request before any limit, zeros included."""
    s = _search(spark, tables_dir, mode)
    return (se.per_photo(s, s.set_totals, "left")
              .select(*PHOTO, F.coalesce("total", F.lit(0)).cast("long").alias("total")))


def top_rated_matches(spark: SparkSession, tables_dir: str, mode: str = "token") -> DataFrame:
    """The five best-rated matches of every photo request, ranked."""
    s = _search(spark, tables_dir, mode)
    return se.per_photo(s, s.set_top).select(*PHOTO, "rank", "index", "rating")


def hydrate_hits(spark: SparkSession, tables_dir: str, mode: str = "token") -> DataFrame:
    """Name, thumbnail and cuisine of each ranked hit."""
    s = _search(spark, tables_dir, mode)
    return se.per_photo(s, s.set_hits).select(*PHOTO, "rank", "index", "name", "small_image",
                                              "cuisine")


def collect_response(spark: SparkSession, tables_dir: str, mode: str = "token") -> DataFrame:
    """Each request's hits as three aligned arrays."""
    s = _search(spark, tables_dir, mode)
    return se.per_photo(s, s.set_responses).select(*PHOTO, "recipe_name", "recipe_url",
                                                   "recipe_cuisine")


def _uploads(spark: SparkSession, tables_dir: str, name: str):
    """Upload records and the job's folder, which gets the unreadable notices and their counts by reason."""
    records, bad = upload_records(raw(spark, tables_dir, "upload_notices"))
    out = work_dir(spark, name)
    bad.write.parquet(f"{out}/quarantine")
    spark.read.parquet(f"{out}/quarantine").groupBy("reason").count().write.parquet(f"{out}/unreadable_counts")
    return records, out


def search_by_labels(spark: SparkSession, tables_dir: str, mode: str = "token",
                     course: str | None = None) -> DataFrame:
    """Every uploaded photo answered with its five best recipes or an error code;
    replies are written to a folder and unreadable notices counted aside."""
    records, out = _uploads(spark, tables_dir, "search")
    resp = se.search_responses(records, _photo_terms(spark, tables_dir),
                               recipes(spark, tables_dir), mode, 5, course)
    resp.write.parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")


def search_by_labels_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo search in which every term must be a whole ingredient ('tomato' misses 'tomato sauce')."""
    return search_by_labels(spark, tables_dir, "exact")


def closest_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For photos whose ingredients no recipe has all of, the recipes that have most of them."""
    records, _ = upload_records(raw(spark, tables_dir, "upload_notices"))
    return se.closest_recipes(records, _photo_terms(spark, tables_dir), recipes(spark, tables_dir))


def daily_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: notices, unreadable ones, new photos and how their searches ended."""
    return reports.daily_search_report(raw(spark, tables_dir, "upload_notices"), _photo_terms(spark, tables_dir),
                                       recipes(spark, tables_dir))


def vocabulary_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected labels that the vocabulary lacks, with the photos and recipes each one concerns."""
    return reports.vocabulary_gaps(raw(spark, tables_dir, "image_labels"), raw(spark, tables_dir, "vocab_files"),
                                   recipes(spark, tables_dir))


def search_with_course(spark: SparkSession, tables_dir: str, course: str = "Main Dishes",
                       mode: str = "token") -> DataFrame:
    """Photo search restricted to recipes of one course."""
    return search_by_labels(spark, tables_dir, mode, course)


def search_status(spark: SparkSession, tables_dir: str, mode: str = "token") -> DataFrame:
    """Outcome code of every upload's search."""
    records, _ = upload_records(raw(spark, tables_dir, "upload_notices"))
    return se.search_status(records, _photo_terms(spark, tables_dir), recipes(spark, tables_dir),
                            mode)


def json_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload's search result as the service's JSON reply."""
    return se.json_responses(search_by_labels(spark, tables_dir))


def search_by_name(spark: SparkSession, tables_dir: str, text: str = "tomato soup",
                   k: int = 5) -> DataFrame:
    """The best-rated recipes whose name holds every word of a text query."""
    found = se.name_matches(recipes(spark, tables_dir), text)
    return top_k(found, rating_order(), k).select("rank", "index", "name", "rating")


def filter_by_tags(spark: SparkSession, tables_dir: str, category: str | None = None,
                   tags=("Italian", "soups")) -> DataFrame:
    """Recipes in an optional course that carry any of the given tags."""
    return se.filter_by_tags(recipes(spark, tables_dir), category, list(tags)).select("index",
                                                                                      "name")
