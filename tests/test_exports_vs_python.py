"""Export round trips, detail-cell extraction, decimals and submissions against plain
Python over the same tables."""

import json
from decimal import ROUND_HALF_UP, Decimal

import pytest
from compare import duck, sql_text
from pyspark.sql import functions as F

import brute
from larder.jobs import catalog, clustering, search
from larder.plans.records import digits_as_int, digits_as_long


@pytest.fixture(scope="module")
def world(sf_small):
    con = duck(sf_small)
    rel = con.sql(sql_text("flat_catalog"))
    flat = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    return con, flat, brute.load_catalog(flat)


def test_export_catalog_csv_round_trip(spark, sf_small):
    back = catalog.export_catalog_csv(spark, sf_small)
    built = catalog.build_catalog(spark, sf_small).select(*back.columns)
    assert back.count() == built.count()
    assert back.exceptAll(built).count() == 0 and built.exceptAll(back).count() == 0


def test_export_cluster_labels(spark, sf_small):
    got = {r["index"]: r["label_text"] for r in clustering.export_cluster_labels(spark, sf_small).collect()}
    want = {r["index"]: f"{r['label']}.0" for r in clustering.assign_clusters(spark, sf_small).collect()}
    assert got == want


def test_flavor_decimals(spark, sf_small, world):
    _, _, recipes = world
    q = Decimal(1).scaleb(-18)
    got = {r["index"]: r for r in catalog.flavor_decimals(spark, sf_small).collect()}
    assert set(got) == set(recipes)
    for i, rec in recipes.items():
        for axis in brute.AXES:
            x = rec["flavor"][axis]
            d = got[i][axis]
            if x is None:
                assert d is None
            else:
                assert d == Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_UP), (i, axis)
                assert float(d) == x or abs(float(d) - x) <= 1e-18


def test_thumbnail_and_cuisine(spark, sf_small, world):
    con, _, _ = world
    want = {}
    for line_no, attrs, images in con.sql(
            "SELECT line_no, attributes, images FROM recipe_details").fetchall():
        cc = brute.dec_list_map(attrs) if attrs is not None else None
        im = brute.dec_str_map(images) if images is not None else None
        want[line_no] = ((im or {}).get("90"), (cc or {}).get("course"), (cc or {}).get("cuisine"))
    got = {r["line_no"]: (r["thumbnail"], r["course"], r["cuisine"])
           for r in catalog.thumbnail_and_cuisine(spark, sf_small).collect()}
    assert got == want


def test_append_submissions(spark, sf_small, world):
    con, _, recipes = world
    rel = con.sql("SELECT DISTINCT ON (submission_id) * FROM recipe_submissions")
    subs = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    ok = [s for s in subs if s["name"] is not None and s["name"].strip()
          and s["ingredients"] is not None and len(s["ingredients"]) >= 1]
    ok.sort(key=lambda s: (s["submitted_at"], s["submission_id"]))
    base = max(recipes)
    want = {}
    for pos, s in enumerate(ok):
        cc = {k: [s[k]] for k in ("course", "cuisine") if s[k] is not None}
        want[base + 1 + pos] = (s["name"].strip(), list(s["ingredients"]), cc, s["image_url"],
                                None if s["amounts"] is None else list(s["amounts"]))
    out = catalog.append_submissions(spark, sf_small)
    rows = {r["index"]: r for r in out.collect()}
    assert len(rows) == out.count() == len(recipes) + len(ok)
    assert {i for i in rows if i <= base} == set(recipes)
    got = {i: (r["name"], list(r["ingredient"]), dict(r["course_cuisine"]), r["big_image"],
               None if r["ingredient_amount"] is None else list(r["ingredient_amount"]))
           for i, r in rows.items() if i > base}
    assert got == want
    assert all(rows[i]["source_index"] is None and rows[i]["rating"] is None for i in want)


def test_course_search_never_finds_more(spark, sf_small):
    wide = {(r["bucket"], r["object_key"]): r["total"] for r in search.search_by_labels(spark, sf_small).collect()}
    narrow = {(r["bucket"], r["object_key"]): (r["total"], r["error_code"])
              for r in search.search_with_course(spark, sf_small).collect()}
    assert set(narrow) == set(wide)
    for up, (total, code) in narrow.items():
        if wide[up] is None:
            assert total is None and code == 0
        else:
            assert total <= wide[up]
            assert (code == 1) == (total == 0)


def _reason(d):
    ref_key = brute.digits(d["ref"], 64)
    rating = brute.digits(d["rating"])

    def empty(c):
        return d[c] is None or d[c] == ""
    decoded = (brute.dec_list_map(d["attributes"]) if d["attributes"] is not None else None,
               brute.dec_flavor(d["flavors"]) if d["flavors"] is not None else None,
               brute.dec_str_map(d["images"]) if d["images"] is not None else None,
               brute.dec_str_list(d["amounts"]) if d["amounts"] is not None else None)
    if ref_key is None:
        reason = "bad_ref"
    elif empty("flavors"):
        reason = "no_flavor"
    elif empty("images"):
        reason = "no_image"
    elif rating is None:
        reason = "bad_rating"
    elif any(x is None for x in decoded):
        reason = "bad_literal"
    elif "90" not in decoded[2]:
        reason = "no_thumbnail"
    else:
        reason = None
    return ref_key, rating, reason


def test_validate_detail_rows(spark, sf_small, world):
    con, _, _ = world
    rel = con.sql("SELECT line_no, ref, attributes, flavors, images, rating, amounts "
                  "FROM recipe_details")
    want = {}
    for row in rel.fetchall():
        d = dict(zip(rel.columns, row))
        want[d["line_no"]] = _reason(d)
    got = {r["line_no"]: (r["ref_key"], r["rating_value"], r["reason"])
           for r in catalog.validate_detail_rows(spark, sf_small).collect()}
    assert got == want


def test_digit_cells_allow_leading_zeros(spark):
    cells = ["0004", "4", "4.0", "", " 4", "+4", "٤", "2147483648", "0000000000000000000012",
             "9223372036854775808", None]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    got = [(r["i"], r["l"]) for r in df.select(digits_as_int(F.col("t")).alias("i"),
                                               digits_as_long(F.col("t")).alias("l")).collect()]
    want = [(brute.digits(c), brute.digits(c, 64)) for c in cells]
    assert got == want
    # leading zeros are fine; a value past the type's range is not
    assert got[0] == (4, 4) and got[8] == (12, 12)
    assert got[7] == (None, 2147483648) and got[9] == (None, None)
