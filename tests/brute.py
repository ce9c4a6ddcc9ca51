"""Plain-Python versions of the recipe jobs, row by row, to check the Spark jobs.

They follow the job descriptions literally (``ast.literal_eval``, ``json``,
``hashlib``) and run on small tables only.
"""

from __future__ import annotations

import ast
import hashlib
import json
import unicodedata
import warnings

AXES = ("sweet", "meaty", "salty", "bitter", "sour", "piquant")


def strip_quotes(s: str) -> str:
    return s[1:-1] if len(s) >= 2 and s[0] == '"' and s[-1] == '"' else s


def lit(s):
    if s is None or s == "":
        return None
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", SyntaxWarning)
            return ast.literal_eval(s)
    except Exception:
        return None


def dec_list_map(s):
    v = lit(strip_quotes(s)) if s is not None else None
    if isinstance(v, dict) and all(isinstance(k, str) for k in v) and all(
            isinstance(x, list) and all(isinstance(y, str) for y in x) for x in v.values()):
        return v
    return None


def dec_str_map(s):
    v = lit(strip_quotes(s)) if s is not None else None
    if isinstance(v, dict) and all(isinstance(k, str) and isinstance(x, str) for k, x in v.items()):
        return v
    return None


def dec_flavor(s):
    v = lit(strip_quotes(s)) if s is not None else None
    if not isinstance(v, dict) or not all(isinstance(k, str) for k in v):
        return None
    out = {}
    for a in AXES:
        x = v.get(a)
        if x is None:
            out[a] = None
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            out[a] = float(x)
        else:
            return None
    return out


def dec_str_list(s):
    v = lit(s)
    if isinstance(v, list) and all(x is None or isinstance(x, str) for x in v):
        return v
    return None


def digits(s, bits=32):
    if not (isinstance(s, str) and s.isascii() and s.isdigit()):
        return None
    v = int(s)
    return v if v < 2 ** (bits - 1) else None


def load_catalog(flat_rows):
    """flat_rows: dicts of the flat catalog. Returns the accepted recipes by index."""
    out = {}
    for r in flat_rows:
        cc = dec_list_map(r["course_cuisine"])
        fl = dec_flavor(r["flavor"])
        im = dec_str_map(r["small_image"])
        rating = digits(r["rating"])
        amt = dec_str_list(r["ingredient_amount"])
        if cc is None or fl is None or im is None or "90" not in im or rating is None or amt is None:
            continue
        out[r["index"]] = dict(index=r["index"], source_index=r["source_index"], name=r["name"],
                               ingredient=list(r["ingredient"]), course_cuisine=cc, flavor=fl,
                               small_image=im["90"], rating=rating, big_image=r["big_image"],
                               ingredient_amount=amt)
    return out


def _is_word(c: str) -> bool:
    cat = unicodedata.category(c)
    return cat.startswith("L") or cat == "Nd"


def tokens(s: str) -> list[str]:
    out, cur = [], []
    for c in s.lower():
        if _is_word(c):
            cur.append(c)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def recipe_terms(recipe, mode):
    if mode == "exact":
        return {x.lower() for x in recipe["ingredient"]}
    return {t for x in recipe["ingredient"] for t in tokens(x)}


def matches(recipes, terms, mode):
    want = set(terms)
    return [r for r in recipes.values() if want <= recipe_terms(r, mode)]


def rating_key(r):
    return (r["rating"] is None, -(r["rating"] or 0), r["index"])


def search(uploads, photo_terms, recipes, mode="token", k=5):
    """uploads: set of (bucket, key); photo_terms: {(bucket, key): [terms]}."""
    out = {}
    for up in uploads:
        terms = photo_terms.get(up)
        if not terms:
            out[up] = dict(error_code=0, total=None, recipe_name=None, recipe_url=None,
                           recipe_cuisine=None)
            continue
        found = matches(recipes, terms, mode)
        if not found:
            out[up] = dict(error_code=1, total=0, recipe_name=None, recipe_url=None,
                           recipe_cuisine=None)
            continue
        best = sorted(found, key=rating_key)[:k]
        out[up] = dict(error_code=None, total=len(found),
                       recipe_name=[r["name"] for r in best],
                       recipe_url=[r["small_image"] for r in best],
                       recipe_cuisine=[r["course_cuisine"].get("cuisine") for r in best])
    return out


def upload_keys(notice_bodies):
    keys = set()
    for body in notice_bodies:
        try:
            v = json.loads(body)
        except Exception:
            continue
        recs = v.get("Records") if isinstance(v, dict) else None
        if not isinstance(recs, list):
            continue
        for rec in recs:
            s3 = (rec or {}).get("s3") or {}
            keys.add(((s3.get("bucket") or {}).get("name"), (s3.get("object") or {}).get("key")))
    return keys


def h(tag: str, key: int) -> int:
    return int(hashlib.md5(f"{tag}:{key}".encode()).hexdigest()[:8], 16)


def nearest(features, centroids):
    best = None
    for j, c in enumerate(centroids):
        d = round(sum((float(a) - b) ** 2 for a, b in zip(features, c)), 9)
        if best is None or d < best[0]:
            best = (d, j)
    return best[1]


def page(members_by_label, label, key, seed=0, size=5):
    m = members_by_label.get(label, [])
    n = len(m)
    if n == 0:
        return []
    off = h(str(seed), key) % n
    return [(p - off, m[p]) for p in range(off, min(off + size, n))]
