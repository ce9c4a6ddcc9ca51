"""Upload notices, hit hydration, course-restricted matching, cluster profiles and
model reloading, checked at whole-table scale against plain Python."""

import json

import numpy as np
import pytest
from compare import duck, sql_text

import brute
from larder.jobs import clustering, search
from larder.jobs import streaming as stream_jobs

CENTROIDS = [[0.75 if a == j else 0.25 for a in range(6)] for j in range(6)]


@pytest.fixture(scope="module")
def world(sf_small):
    con = duck(sf_small)
    rel = con.sql(sql_text("flat_catalog"))
    recipes = brute.load_catalog([dict(zip(rel.columns, r)) for r in rel.fetchall()])
    return con, recipes


def _records(con):
    """(notice_id, record_pos) -> (bucket, key, size) for readable notices."""
    out = {}
    for nid, body in con.sql("SELECT notice_id, min(body) FROM upload_notices "
                             "GROUP BY notice_id").fetchall():
        try:
            v = json.loads(body)
        except ValueError:
            continue
        recs = v.get("Records") if isinstance(v, dict) else None
        if not isinstance(recs, list):
            continue
        for pos, rec in enumerate(recs):
            s3 = (rec or {}).get("s3") or {}
            obj = s3.get("object") or {}
            out[(nid, pos)] = ((s3.get("bucket") or {}).get("name"), obj.get("key"), obj.get("size"))
    return out


def test_flatten_and_attach(spark, sf_small, world):
    con, _ = world
    want = _records(con)
    flat = stream_jobs.flatten_upload_notices(spark, sf_small)
    got = {(r["notice_id"], r["record_pos"]): (r["bucket"], r["object_key"], r["size"])
           for r in flat.collect()}
    assert got == want
    labels = {(b, k): lab for b, k, lab in con.sql(
        "SELECT DISTINCT ON (bucket, object_key) bucket, object_key, labels FROM image_labels"
    ).fetchall()}
    attached = {(r["notice_id"], r["record_pos"]): r["labels"]
                for r in stream_jobs.attach_detections(spark, sf_small).collect()}
    assert set(attached) == set(want)
    for key, (b, k, _) in want.items():
        expected = labels.get((b, k))
        got_labels = attached[key]
        if expected is None:
            assert got_labels is None
        else:
            assert [(x["name"], x["confidence"]) for x in got_labels] == \
                   [(x["name"], x["confidence"]) for x in expected]


@pytest.mark.parametrize("mode", ["token", "exact"])
def test_terms_and_course(spark, sf_small, world, mode):
    _, recipes = world
    want_tokens = set(brute.tokens("Main Dishes"))

    def course_ok(r):
        courses = r["course_cuisine"].get("course")
        if courses is None:
            return False
        if mode == "token":
            return any(want_tokens & set(brute.tokens(c)) for c in courses if c is not None)
        return any(c is not None and c.lower() == "main dishes" for c in courses)

    want = {r["index"] for r in brute.matches(recipes, ["tomato"], mode) if course_ok(r)}
    got = {r["index"] for r in search.recipes_with_terms_and_course(spark, sf_small, mode=mode)
           .collect()}
    assert got == want


def test_cluster_profile(spark, sf_small, world):
    _, recipes = world
    groups = {}
    for i in sorted(recipes):
        f = recipes[i]["flavor"]
        if any(f[a] is None for a in brute.AXES):
            continue
        feats = [float(np.float32(f[a])) for a in brute.AXES]
        groups.setdefault(brute.nearest(feats, CENTROIDS), []).append((feats, recipes[i]["rating"]))
    got = {r["label"]: r for r in clustering.cluster_profile(spark, sf_small).collect()}
    assert set(got) == set(groups)
    for label, members in groups.items():
        row = got[label]
        assert row["n"] == len(members)
        mean = np.mean(np.array([m[0] for m in members]), axis=0)
        assert np.allclose(row["mean_features"], mean, atol=1e-9)
        rated = [m[1] for m in members if m[1] is not None]
        if rated:
            assert abs(row["avg_rating"] - sum(rated) / len(rated)) < 1e-9
        else:
            assert row["avg_rating"] is None


def test_persist_model_labels_survive_reload(spark, sf_small):
    rows = clustering.persist_model(spark, sf_small).collect()
    assert rows and all(r["label_before"] == r["label_after"] for r in rows)
