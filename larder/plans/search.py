"""Photo search: image labels to the best-rated recipes containing all of them.

For every uploaded meal photo the detected labels are filtered by confidence, kept
when they name a vocabulary ingredient, and the recipes containing every such term
are ranked by rating. Each photo gets the five best as three aligned arrays (names,
thumbnails, cuisines) or an error code: 0 when no label is a known ingredient, 1 when
no recipe matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import strip_ws, tokens
from larder.operators.containment import closest_to_sets, match_members, match_sets, recipe_terms, set_key, summarize_sets
from larder.operators.grouping import broadcast_if_small
from larder.session import materialize

PHOTO = ["bucket", "object_key"]

# Photos with the same terms that one row holds when all their matches are listed.
PHOTOS_PER_GROUP = 5_000


# ---------------------------------------------------------------- vocabulary

def split_vocabulary(vocab_files: DataFrame) -> DataFrame:
    """(file_id, pos, piece): every comma-separated piece of each body, verbatim.

    Only commas separate; line breaks, tabs and spaces stay in the pieces, and empty
    pieces are kept, so a body with c commas gives c + 1 rows.
    """
    return vocab_files.select(
        "file_id", F.posexplode(F.split(F.col("body"), ",", -1)).alias("pos", "piece")
    ).withColumn("pos", F.col("pos").cast("int"))


def clean_terms(pieces: DataFrame) -> DataFrame:
    """(term): pieces stripped of white space at both ends, lower-cased, non-empty,
    distinct."""
    term = F.lower(strip_ws(F.col("piece")))
    return pieces.select(term.alias("term")).where(F.col("term") != "").distinct()


def distinct_vocabulary(vocab_files: DataFrame, file_id: int) -> DataFrame:
    return clean_terms(split_vocabulary(vocab_files.where(F.col("file_id") == file_id)))


def merge_vocabulary(*term_sets: DataFrame) -> DataFrame:
    """Set union of vocabularies; merging the same file twice changes nothing."""
    out = term_sets[0].select("term")
    for other in term_sets[1:]:
        out = out.unionByName(other.select("term"))
    return out.distinct()


def vocabulary(vocab_files: DataFrame) -> DataFrame:
    """All terms of every vocabulary file version."""
    return clean_terms(split_vocabulary(vocab_files))


def write_vocabulary(terms: DataFrame, path: str) -> None:
    """Write terms as one comma-separated UTF-8 text file.

    Each term is written followed by a comma (the writer's line separator), so the
    file streams from one task without building one large value; the empty piece
    after the last comma is dropped on reading. Terms holding a comma could not be
    read back and are left out.
    """
    (terms.where((F.col("term") != "") & ~F.col("term").contains(","))
          .select(F.col("term").alias("value")).orderBy("value").coalesce(1)
          .write.mode("errorifexists").option("lineSep", ",").text(path))


# ---------------------------------------------------------------- labels

def confident_labels(image_labels: DataFrame, min_confidence: float = 70.0,
                     max_labels: int = 123) -> DataFrame:
    """(bucket, object_key, pos, name, confidence): each photo's most confident labels.

    Entries at or above ``min_confidence`` are kept, at most ``max_labels`` of them
    by confidence descending, ties by list position. The filter, sort and cut run
    inside each row's array, so only the duplicate-photo removal shuffles.
    """
    photos = image_labels.dropDuplicates(PHOTO)
    entries = F.transform("labels", lambda x, i: F.struct(
        (-x["confidence"]).alias("neg"), i.alias("pos"), x["name"].alias("name"),
        x["confidence"].alias("confidence")))
    kept = F.filter(entries, lambda e: e["confidence"] >= F.lit(min_confidence))
    best = F.slice(F.array_sort(kept), 1, max_labels)
    return (photos.select(*PHOTO, F.explode(best).alias("e"))
                  .select(*PHOTO, F.col("e.pos").cast("int").alias("pos"),
                          F.col("e.name").alias("name"), F.col("e.confidence").alias("confidence")))


def known_labels(confident: DataFrame, terms: DataFrame) -> DataFrame:
    """Labels whose lower-cased (untrimmed) name is a vocabulary term."""
    vocab = broadcast_if_small(terms.select("term").distinct())
    return (confident.withColumn("term", F.lower("name"))
                     .join(vocab, "term", "left_semi")
                     .select(*PHOTO, "pos", "term"))


def collect_terms(known: DataFrame) -> DataFrame:
    """(bucket, object_key, terms): each photo's terms in label order, repeats kept."""
    return (known.groupBy(*PHOTO)
                 .agg(F.array_sort(F.collect_list(F.struct("pos", "term"))).alias("_t"))
                 .select(*PHOTO, F.col("_t.term").alias("terms")))


def photo_terms(image_labels: DataFrame, vocab_files: DataFrame,
                min_confidence: float = 70.0, max_labels: int = 123) -> DataFrame:
    conf = confident_labels(image_labels, min_confidence, max_labels)
    return collect_terms(known_labels(conf, vocabulary(vocab_files)))


# ---------------------------------------------------------------- recipes

def cuisine(course_cuisine: str = "course_cuisine") -> Column:
    """The 'cuisine' list of a course/cuisine map, null when absent."""
    return F.try_element_at(F.col(course_cuisine), F.lit("cuisine"))


def course_matches(course: str, mode: str = "token") -> Column:
    """Recipe filter on its 'course' list.

    token: some course value shares a lower-cased letter-or-digit token with
    ``course`` ('Main Dishes' also matches 'Side Dishes'); exact: some value equals
    ``course`` ignoring case. Recipes without a 'course' key never match.
    """
    values = F.try_element_at(F.col("course_cuisine"), F.lit("course"))
    if mode == "token":
        want = tokens(F.lit(course))
        cond = F.exists(values, lambda v: F.arrays_overlap(tokens(v), want))
    elif mode == "exact":
        cond = F.exists(values, lambda v: F.lower(v) == F.lower(F.lit(course)))
    else:
        raise ValueError(f"unknown match mode {mode!r}")
    return F.coalesce(cond, F.lit(False))


# ---------------------------------------------------------------- matching

@dataclass
class PhotoSearch:
    """Intermediate results of a photo search, per distinct term set and per photo."""
    requests: DataFrame      # bucket, object_key, terms (null when none), set_key
    sets: DataFrame          # set_key, terms (distinct)
    recipe_terms: DataFrame  # index, rating, terms
    set_totals: DataFrame    # set_key, total
    set_top: DataFrame       # set_key, rank, index, rating
    set_hits: DataFrame      # set_key, rank, index, name, small_image, cuisine
    set_responses: DataFrame  # set_key, recipe_name, recipe_url, recipe_cuisine

    @property
    def set_matches(self) -> DataFrame:
        """(set_key, index, rating) of every match, found when it is read."""
        return match_sets(self.sets, self.recipe_terms)


def plan_photo_search(requests: DataFrame, recipes: DataFrame, mode: str = "token",
                      k: int = 5, course: str | None = None) -> PhotoSearch:
    """Match photo term lists against the catalog, solving each term set once.

    requests: (bucket, object_key, terms) with terms null or non-empty.

    The request table feeds both the distinct term sets and the final per-photo
    join, so it is materialized once rather than rebuilt from the label scan twice.
    """
    if course is not None:
        recipes = recipes.where(course_matches(course, mode))
    req = materialize(requests.withColumn(
        "set_key", F.when(F.col("terms").isNotNull(), set_key("terms"))))
    sets = materialize(req.where(F.col("set_key").isNotNull())
                          .select("set_key", F.array_distinct("terms").alias("terms"))
                          .dropDuplicates(["set_key"]))
    rterms = recipe_terms(recipes, mode)
    totals, top = summarize_sets(sets, rterms, k)
    info = recipes.select("index", "name", "small_image", cuisine().alias("cuisine"))
    hits = top.join(info, "index").select("set_key", "rank", "index", "name", "small_image",
                                          "cuisine")
    responses = (hits.groupBy("set_key")
                     .agg(F.array_sort(F.collect_list(
                          F.struct("rank", "name", "small_image", "cuisine"))).alias("_h"))
                     .select("set_key", F.col("_h.name").alias("recipe_name"),
                             F.col("_h.small_image").alias("recipe_url"),
                             F.col("_h.cuisine").alias("recipe_cuisine")))
    return PhotoSearch(req, sets, rterms, totals, top, hits, responses)


def per_photo(search: PhotoSearch, per_set: DataFrame, how: str = "inner") -> DataFrame:
    """Spread per-set results to every photo whose terms form that set.

    Both sides are materialized, so adaptive execution can split a term set that
    many photos share.
    """
    return search.requests.where(F.col("set_key").isNotNull()).join(materialize(per_set), "set_key", how)


def all_matches(photos: DataFrame, recipes: DataFrame, mode: str = "token") -> DataFrame:
    """(bucket, object_key, index, rating): every recipe that has all of a photo's terms.

    photos: (bucket, object_key, terms). Photos with the same terms are searched together,
    in groups of at most about ``PHOTOS_PER_GROUP``.
    """
    asked = materialize(photos.select(*PHOTO, set_key("terms").alias("set_key"), F.array_distinct("terms").alias("terms")))
    group = F.pmod(F.xxhash64(*PHOTO), F.lit(1 + asked.count() // PHOTOS_PER_GROUP))
    groups = materialize(asked.groupBy("set_key", group.alias("group"))
                              .agg(F.first("terms").alias("terms"), F.collect_list(F.struct(*PHOTO)).alias("photos")))
    return match_members(groups, recipe_terms(recipes, mode), "photos")


def _with_outcomes(search: PhotoSearch, per_set: DataFrame) -> DataFrame:
    """Every request with its set's columns, null where it has no terms or no match.

    Requests without terms skip the join, where their null key would meet in one task.
    """
    found = per_photo(search, per_set, "left")
    without = search.requests.where(F.col("set_key").isNull())
    return found.unionByName(without, allowMissingColumns=True)


def search_responses(uploads: DataFrame, terms: DataFrame, recipes: DataFrame,
                     mode: str = "token", k: int = 5, course: str | None = None) -> DataFrame:
    """One row per distinct upload (bucket, object_key): error_code, total and the
    three aligned arrays of its best k matches."""
    ups = uploads.select(*PHOTO).dropDuplicates(PHOTO)
    req = ups.join(terms, PHOTO, "left")
    s = plan_photo_search(req, recipes, mode, k, course)
    out = _with_outcomes(s, s.set_totals.join(s.set_responses, "set_key"))
    code = (F.when(F.col("terms").isNull(), F.lit(0))
             .when(F.coalesce(F.col("total"), F.lit(0)) == 0, F.lit(1)))
    ok = code.isNull()
    return out.select(
        *PHOTO, code.cast("int").alias("error_code"),
        F.when(F.col("terms").isNotNull(), F.coalesce("total", F.lit(0))).cast("long")
         .alias("total"),
        F.when(ok, F.col("recipe_name")).alias("recipe_name"),
        F.when(ok, F.col("recipe_url")).alias("recipe_url"),
        F.when(ok, F.col("recipe_cuisine")).alias("recipe_cuisine"))


def search_status(uploads: DataFrame, terms: DataFrame, recipes: DataFrame,
                  mode: str = "token") -> DataFrame:
    """Outcome code per upload: 0 no known ingredient, 1 no matching recipe, else null."""
    ups = uploads.select(*PHOTO).dropDuplicates(PHOTO)
    req = ups.join(terms, PHOTO, "left")
    s = plan_photo_search(req, recipes, mode)
    out = _with_outcomes(s, s.set_totals)
    code = (F.when(F.col("terms").isNull(), F.lit(0))
             .when(F.coalesce(F.col("total"), F.lit(0)) == 0, F.lit(1)))
    return out.select(*PHOTO, code.cast("int").alias("error_code"))


def closest_recipes(uploads: DataFrame, terms: DataFrame, recipes: DataFrame, k: int = 5) -> DataFrame:
    """(bucket, object_key, rank, index, name, matched, missing) for photos that no recipe answers in full.

    Per photo the ``k`` recipes that have the most of its terms as whole ingredients, and
    the terms that each of them lacks, in the photo's order. Photos with the same terms
    are solved once.
    """
    req = uploads.select(*PHOTO).dropDuplicates(PHOTO).join(terms, PHOTO)
    s = plan_photo_search(req, recipes, "exact")
    unanswered = s.sets.join(s.set_totals, "set_key", "left_anti")
    best = closest_to_sets(unanswered, recipe_terms(recipes, "exact"), k).join(recipes.select("index", "name"), "index")
    missing = F.filter(F.array_distinct("terms"), lambda t: F.array_contains("missing", t))
    return per_photo(s, best).select(*PHOTO, "rank", "index", "name", "matched", missing.alias("missing"))


def json_responses(responses: DataFrame) -> DataFrame:
    """The service's reply per upload: status 200 and a JSON body holding either the
    error code or the three arrays (a missing cuisine is a JSON null)."""
    err = F.to_json(F.struct(F.col("error_code")))
    ok = F.to_json(F.struct("recipe_name", "recipe_url", "recipe_cuisine"),
                   {"ignoreNullFields": "false"})
    body = F.when(F.col("error_code").isNotNull(), err).otherwise(ok)
    return responses.select(*PHOTO, F.lit(200).alias("status_code"), body.alias("body"))


# ---------------------------------------------------------------- catalog browsing

def _norm(c: Column) -> Column:
    return F.lower(strip_ws(c))


def catalog_terms(recipes: DataFrame) -> DataFrame:
    """(term): every ingredient trimmed and lower-cased, without empty terms or terms
    holding a comma, distinct."""
    return (recipes.select(F.explode("ingredient").alias("term"))
                   .select(_norm(F.col("term")).alias("term"))
                   .where((F.col("term") != "") & ~F.col("term").contains(","))
                   .distinct())


def distinct_terms() -> Column:
    """A recipe's distinct trimmed, lower-cased ingredients, empty ones dropped."""
    return F.array_distinct(F.filter(F.transform("ingredient", _norm), lambda t: t != ""))


def ingredient_frequencies(recipes: DataFrame) -> DataFrame:
    """(term, recipes): number of recipes using each trimmed, lower-cased term.

    Terms are made distinct within each recipe first (no shuffle); the count is a
    partial aggregation, so a term used by most recipes is summed map-side.
    """
    return (recipes.select(F.explode(distinct_terms()).alias("term"))
                   .groupBy("term").agg(F.count(F.lit(1)).alias("recipes")))


def tag_counts(recipes: DataFrame) -> DataFrame:
    """(kind, tag, recipes, rated, mean_rating) per course or cuisine tag.

    kind is the course_cuisine key ('course', 'cuisine'); tags are trimmed and
    lower-cased, as tag filtering compares them, and counted once per recipe. These
    are the counts behind the browse filters. Tags are made distinct within each
    recipe (no shuffle) and the counts are a partial aggregation, so a tag carried by
    most recipes is summed map-side.
    """
    pairs = F.flatten(F.transform(F.map_entries("course_cuisine"), lambda e: F.transform(
        e["value"], lambda v: F.struct(e["key"].alias("kind"), _norm(v).alias("tag")))))
    per_recipe = F.array_distinct(F.filter(pairs, lambda p: p["tag"] != ""))
    return (recipes.select("rating", F.explode(per_recipe).alias("p"))
                   .groupBy(F.col("p.kind").alias("kind"), F.col("p.tag").alias("tag"))
                   .agg(F.count(F.lit(1)).alias("recipes"), F.count("rating").alias("rated"),
                        F.avg("rating").alias("mean_rating")))


def name_matches(recipes: DataFrame, text: str) -> DataFrame:
    """Recipes whose name holds every letter-or-digit token of ``text`` (case-blind).
    A text with no tokens matches every recipe."""
    want = tokens(F.lit(text))
    have = tokens(F.col("name"))
    return recipes.where(F.coalesce(F.forall(want, lambda t: F.array_contains(have, t)),
                                    F.lit(False)))


def filter_by_tags(recipes: DataFrame, category: str | None, tags: list[str]) -> DataFrame:
    """Recipes whose course list holds ``category`` (when given) and that carry any of
    ``tags`` in any course/cuisine list (when tags are given). Case and surrounding
    white space are ignored."""
    cond = F.lit(True)
    if category is not None:
        courses = F.try_element_at(F.col("course_cuisine"), F.lit("course"))
        cat = _norm(F.lit(category))
        cond = cond & F.coalesce(F.exists(courses, lambda v: _norm(v) == cat), F.lit(False))
    if tags:
        want = F.array(*[_norm(F.lit(t)) for t in tags])
        values = F.flatten(F.map_values(F.col("course_cuisine")))
        cond = cond & F.coalesce(F.exists(values, lambda v: F.array_contains(want, _norm(v))),
                                 F.lit(False))
    return recipes.where(cond)
