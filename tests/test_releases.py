"""Released tables, object listings, closest sets and hot term sets, on rows made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from larder.jobs.releases import release_catalog, released_recipes
from larder.operators.containment import closest_to_sets
from larder.plans import search as se
from larder.plans.records import decode_detail_cells
from larder.sources.text_files import list_objects
from larder.streaming import jobs as sj


def test_second_catalog_leaves_nothing_of_the_first(spark, scratch):
    scores = "{'sweet': 0.9, 'meaty': 0.1, 'salty': 0.1, 'bitter': 0.1, 'sour': 0.1, 'piquant': 0.1}"
    schema = "line_no long, ref string, attributes string, flavors string, images string, rating string, image_url string, amounts string"
    lines = spark.createDataFrame([(i, f"dish {i},salt") for i in range(6)], "row_no long, line string")

    def details(refs, flavor=scores):
        return spark.createDataFrame([(i, str(ref), "{'course': ['Soups']}", flavor, "{'90': 'u'}", "4", "", "[]") for i, ref in enumerate(refs)], schema)
    release_catalog(lines, details([0, 1, 2, 2, 5]), scratch)
    release_catalog(lines, details([1, 2], scores.replace("0.9", "None")).union(details([4])), scratch)
    assert sorted(tuple(r) for r in released_recipes(spark, scratch).collect()) == [
        (0, 1, "dish 1", 4, None), (1, 2, "dish 2", 4, None), (2, 4, "dish 4", 4, 0)]


def test_listing_has_empty_and_nested_objects(spark, scratch):
    sizes = {"a.txt": 3, "b/c d.txt": 0, "b/e/f=1/ü.bin": 70_000, "empty": 0}
    for key, size in sizes.items():
        os.makedirs(os.path.dirname(f"{scratch}/{key}"), exist_ok=True)
        with open(f"{scratch}/{key}", "wb") as file:
            file.write(b"x" * size)
    os.makedirs(f"{scratch}/nothing/here")
    assert {r["key"]: r["size"] for r in list_objects(spark, scratch).collect()} == sizes
    assert list_objects(spark, f"{scratch}/b/").count() == 2


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_closest_sets_need_several_lookups(spark, max_broadcast):
    wanted = [f"t{i}" for i in range(9)]
    recipes = [(i, i % 3 or None, wanted[:i % 8] + ["other"]) for i in range(20)]
    sets = spark.createDataFrame([("all", wanted), ("two", ["t1", "unknown"]), ("none", ["x", "y", "z"])], "set_key string, terms array<string>")
    got = closest_to_sets(sets, spark.createDataFrame(recipes, "index long, rating int, terms array<string>"), 6, max_broadcast=max_broadcast)
    want = set()
    for key, terms in (("all", wanted), ("two", ["t1", "unknown"])):
        near = sorted((-len(set(terms) & set(have)), -(rating or 0), i) for i, rating, have in recipes if set(terms) & set(have))
        want |= {(key, rank, i, -matched) for rank, (matched, _, i) in enumerate(near[:6])}
    assert {tuple(r)[:4] for r in got.collect()} == want


def test_shared_term_set_is_split_over_tasks(spark):
    photos = spark.range(60_000).select(F.lit("b").alias("bucket"), F.concat(F.lit("photo-"), F.col("id")).alias("object_key"),
                                        F.when(F.col("id") % 100 > 0, F.array(F.lit("salt"))).otherwise(F.array(F.concat(F.lit("t"), "id"))).alias("terms"))
    recipes = spark.createDataFrame([(0, "soup", ["salt"], 5, None, None)], "index long, name string, ingredient array<string>, rating int, "
                                    "small_image string, course_cuisine map<string,array<string>>")
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        search = se.plan_photo_search(photos.repartition(16), recipes)
        for per_set in (search.set_matches, search.set_totals, search.set_top, search.set_hits, search.set_responses):
            found = se.per_photo(search, per_set)
            assert len(found.collect()) == 59_400
            assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


def test_repeated_dict_keys_keep_the_last_value(spark):
    cells = spark.createDataFrame([("{'course': ['a'], 'course': ['b']}", "{'sweet': 1, 'sweet': 0.5}", "{'90': 'first', '90': 'last'}", "[]")], "a string, f string, i string, m string")
    (row,) = decode_detail_cells(cells, "a", "f", "i", "m").collect()
    assert (row["course_cuisine"], row["flavor"]["sweet"], row["images_map"]) == ({"course": ["b"]}, 0.5, {"90": "last"})
    assert decode_detail_cells(cells, "a", "f", "i", "m").select(F.size("images_map")).first()[0] == 1


def test_streams_without_a_batch_have_typed_results(spark, scratch):
    assert sj.read_responses(spark, scratch).columns[-1] == "run" and sj.read_responses(spark, scratch).count() == 0
    assert sj.read_recommendations(spark, scratch).count() == sj.read_rating_versions(spark, scratch).count() == 0
    assert sj.read_notices(spark, sj.NoticeOutputs(scratch)).count() == sj.read_records(spark, sj.NoticeOutputs(scratch), True).count() == 0
