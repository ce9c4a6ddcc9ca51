"""Totals and best recipes per term set, against counting in plain Python."""

import random

import pyarrow as pa

from larder.operators import containment
from larder.operators.containment import set_key, summarize_sets


def test_totals_and_best_of_common_and_rare_terms(spark):
    draw = random.Random(3)
    # Made-up recipes: 'a' to 'e' are common, 'rare' is in too few for a bit set.
    recipes = [(i, draw.choice([None, 1, 2, 3, 4, 5]), [t for t in "abcde" if draw.random() < 0.5] + ["rare"] * (i % 1500 == 7))
               for i in range(9000)]
    asked = [["a"], ["a", "b"], ["e", "c", "a"], ["a", "b", "c", "d", "e"], ["rare"], ["rare", "a"], ["a", "unknown"]]
    sets = spark.createDataFrame([(t,) for t in asked], "terms array<string>").select(set_key("terms").alias("set_key"), "terms")
    totals, top = summarize_sets(sets, spark.createDataFrame(recipes, "index long, rating int, terms array<string>"), 5)
    want_totals, want_top = {}, []
    for terms in asked:
        found = sorted((-(r or 0), i, r) for i, r, have in recipes if set(terms) <= set(have))
        key = "\u0001".join(sorted(terms))
        if found:
            want_totals[key] = len(found)
        want_top += [(key, rank, i, r) for rank, (_, i, r) in enumerate(found[:5])]
    assert {r.set_key: r.total for r in totals.collect()} == want_totals
    assert sorted(map(tuple, top.collect()), key=lambda r: r[:2]) == sorted(want_top, key=lambda r: r[:2])


def test_many_sets_are_compared_at_once():
    draw = random.Random(5)
    # Made-up recipes and sets; 't0' is the most common term, those from 't20' on are rare or unknown.
    def terms(most):
        return [f"t{i}" for i in sorted({min(25, int(draw.paretovariate(0.7)) - 1) for _ in range(draw.randint(1, most))})]
    recipes = pa.table({"part": pa.array([0] * 9000, pa.int32()), "index": pa.array(range(9000), pa.int64()),
                        "rating": pa.array([draw.choice([None, 1, 5]) for _ in range(9000)], pa.int32()),
                        "terms": [["rare"] * (i % 1500 == 7) + terms(9) for i in range(9000)]})
    packed = containment._pack(recipes)
    block = containment.RecipeBlock(pa.scalar({c: packed[c][0].as_py() for c in packed.column_names[1:]}, pa.struct(
        {c: packed.schema.field(c).type for c in packed.column_names[1:]})))
    sets = [["rare"], ["rare", "t0"], *(terms(6) for _ in range(3000))]
    totals, owners, places = block.best(pa.array(sets), 5)
    found = {}
    for owner, place in zip(owners.tolist(), places.tolist()):
        found.setdefault(owner, []).append(place)
    for i, asked in enumerate(sets):
        want = block.with_all(asked).tolist()
        assert (totals[i], found.get(i, [])) == (len(want), want[:5])
