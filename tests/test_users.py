"""User jobs (favourites page, home cards, profile recommendations) against plain
Python over the same tables: DuckDB gives the current feedback and taste profiles,
``brute`` decodes the catalog, and the paging, ranking and cluster rules are applied
row by row."""

import numpy as np
import pytest
from compare import duck, sql_text

import brute
from larder.jobs import users

CENTROIDS = [[0.75 if a == j else 0.25 for a in range(6)] for j in range(6)]


@pytest.fixture(scope="module")
def world(sf_small):
    con = duck(sf_small)
    rel = con.sql(sql_text("flat_catalog"))
    recipes = brute.load_catalog([dict(zip(rel.columns, r)) for r in rel.fetchall()])
    rel = con.sql(sql_text("current_feedback"))
    feedback = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    profiles = con.sql(sql_text("taste_profiles")).fetchall()
    members = {}
    for i in sorted(recipes):
        f = recipes[i]["flavor"]
        if any(f[a] is None for a in brute.AXES):
            continue
        feats = [float(np.float32(f[a])) for a in brute.AXES]
        members.setdefault(brute.nearest(feats, CENTROIDS), []).append(i)
    return recipes, feedback, profiles, members


@pytest.mark.parametrize("page", [0, 1])
def test_favorites_page(spark, sf_small, world, page):
    recipes, feedback, _, _ = world
    first_index = {}
    for i in sorted(recipes):
        first_index.setdefault(recipes[i]["source_index"], i)
    per_user = {}
    for row in feedback:
        if row["favorite"] is True and row["recipe_row"] in first_index:
            per_user.setdefault(row["user_id"], []).append(row)
    want = set()
    for user, rows in per_user.items():
        rows.sort(key=lambda r: (-r["fav_at"].timestamp(), r["recipe_row"]))
        for rank, row in enumerate(rows):
            if page * 6 <= rank < page * 6 + 6:
                idx = first_index[row["recipe_row"]]
                want.add((user, rank, row["recipe_row"], idx, recipes[idx]["name"]))
    got = {tuple(r) for r in users.favorites_page(spark, sf_small, page=page).select(
        "user_id", "rank", "recipe_row", "index", "name").collect()}
    assert got == want


def test_home_cards(spark, sf_small, world):
    recipes, _, profiles, members = world
    cards = {label: sorted((recipes[i] for i in ids), key=brute.rating_key)[:6]
             for label, ids in members.items()}
    want = set()
    for user, feats in profiles:
        label = brute.nearest(list(feats), CENTROIDS)
        for rank, r in enumerate(cards.get(label, [])):
            want.add((user, label, rank, r["index"], r["name"], r["rating"]))
    got = {tuple(r) for r in users.home_cards(spark, sf_small).select(
        "user_id", "label", "rank", "index", "name", "rating").collect()}
    assert got == want
