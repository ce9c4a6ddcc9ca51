"""Search index, recipe pages, ingredient pairs and catalog deliveries, against plain Python."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

import brute
from compare import duck, sql_text
from larder.jobs import publishing as jobs
from larder.jobs import users
from larder.plans.catalog import build_catalog
from larder.plans.publishing import ingredient_pairings
from larder.schemas import FLAVOR_AXES, RECIPE_SCHEMA


@pytest.fixture(scope="module")
def catalog(sf_small):
    rel = duck(sf_small).sql(sql_text("flat_catalog"))
    return brute.load_catalog([dict(zip(rel.columns, r)) for r in rel.fetchall()])


def recipe(index, ingredient, course_cuisine=None, flavor=(None,) * 6, rating=3, source=None):
    """A recipe made up for the test."""
    return (index, index if source is None else source, f"dish {index}", ingredient, course_cuisine or {}, flavor, "u", rating, "", ["1"])


def index_entries(recipes):
    found = set()
    for r in recipes:
        for field, values in (("ingredient", r["ingredient"]), ("course", r["course_cuisine"].get("course") or [])):
            for value in values:
                if value is not None:
                    found |= {(field, "exact", value.lower(), r["index"], r["rating"])} if value else set()
                    found |= {(field, "token", t, r["index"], r["rating"]) for t in brute.tokens(value)}
    return found


def test_search_index_lists_every_term(spark, sf_small, catalog):
    got = [tuple(r) for r in jobs.build_search_index(spark, sf_small).collect()]
    assert len(got) == len(set(got)) and set(got) == index_entries(catalog.values())


def test_recipe_pages(spark, sf_small, catalog):
    ratings = {r["recipe_row"]: (r["n"], r["avg_rating"]) for r in users.rating_summary(spark, sf_small).collect()}
    want = {}
    for i, r in catalog.items():
        scores = [(-r["flavor"][a], at, a) for at, a in enumerate(FLAVOR_AXES) if r["flavor"][a] is not None]
        tags = (r["course_cuisine"].get("course") or []) + (r["course_cuisine"].get("cuisine") or [])
        want[i] = (i, r["name"], tags, r["big_image"], *ratings.get(r["source_index"], (0, None)),
                   min(scores)[2] if scores else None, r["ingredient"], r["ingredient_amount"])
    got = jobs.publish_recipe_pages(spark, sf_small).collect()
    assert {r["index"]: tuple(r) for r in got} == want and len(got) == len(want)


def test_one_page_and_ties(spark, scratch):
    rows = [recipe(0, ["a"], {"cuisine": ["Thai"], "course": ["Soups", "Lunch"]}, (None, 0.5, 0.5, 0.1, None, 0.5), source=7), recipe(1, [], source=7), recipe(2_000_000, [])]
    at = dt.datetime(2025, 7, 1)
    feedback = spark.createDataFrame([(1, 1, 7, at, 4, None), (1, 1, 7, at, 4, None), (2, 2, 7, at, 5, None), (3, 3, 99, at, 1, None)],
                                     "feedback_id long, user_id long, recipe_row long, given_at timestamp, stars int, favorite boolean")
    jobs.publish_pages(spark.createDataFrame(rows, RECIPE_SCHEMA), feedback, scratch)
    (page,) = jobs.released_pages(spark, scratch, 0).collect()
    assert (page["tags"], page["n"], float(page["avg_rating"]), page["main_flavor"]) == (["Soups", "Lunch", "Thai"], 2, 4.5, "meaty")
    assert {(r["index"], r["n"], r["main_flavor"]) for r in jobs.released_pages(spark, scratch).collect()} == {(0, 2, "meaty"), (1, 2, None), (2_000_000, 0, None)}
    assert jobs.released_pages(spark, scratch, 3).count() == 0


def pairings(term_lists):
    single, double = Counter(), Counter()
    for terms in ({x.strip().lower() for x in values} - {""} for values in term_lists):
        single.update(terms)
        double.update(combinations(sorted(terms), 2))
    return {pair: (n, pytest.approx(n * len(term_lists) / (single[pair[0]] * single[pair[1]]))) for pair, n in double.items()}


def test_ingredient_pairings(spark, sf_small, catalog):
    got = jobs.ingredient_pairings(spark, sf_small).collect()
    want = pairings([r["ingredient"] for r in catalog.values()])
    assert {(r["term"], r["other"]): (r["recipes"], r["lift"]) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_pairings_of_a_very_long_recipe(spark, max_broadcast):
    lists = [[f"t{i}" for i in range(700)], ["T1 ", "t2", "t1", ""], [], ["é", "z", "\U0001f35e", "￮"], ["t2"]]
    table = spark.createDataFrame([recipe(i, values) for i, values in enumerate(lists)], RECIPE_SCHEMA)
    got = {(r["term"], r["other"]): (r["recipes"], r["lift"]) for r in ingredient_pairings(table, max_broadcast).collect()}
    assert got == pairings(lists) and len(got) == 700 * 699 // 2 + 6
