"""Near-duplicate components against a comparison of all pairs."""

import random

import pytest

from larder.llm.components import components
from larder.llm.minhash import near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, node string, band int"


def shingles(text):
    words = (text or "").encode().lower().split()
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def all_pairs(rows):
    parent = {d: d for d, *_ in rows if d is not None}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = [(d, shingles(t)) for d, t, *_ in rows if d is not None]
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: root(d) for d in parent}


def edited_copies(seed, groups, copies):
    """Random texts and copies of each with a share of the words replaced."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows = []
    for _ in range(groups):
        base = [word() for _ in range(rng.randint(3, 120))]
        for _ in range(copies):
            share = rng.choice([0, 0.01, 0.03, 0.06, 0.1])
            rows.append((len(rows) * 7 % 10007, " ".join(word() if rng.random() < share else w for w in base), "x", 1))
    return rows


@pytest.mark.parametrize("block_shingles", [2_000_000, 400])
def test_equals_all_pairs(spark, block_shingles):
    rows = edited_copies(1, 25, 8) + edited_copies(2, 1, 60)
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    random.Random(3).shuffle(rows)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), block_shingles=block_shingles).collect()
    assert {r.doc_id: r.component_id for r in got} == all_pairs(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert {r.doc_id: r.n_shingles for r in got} == {d: len(shingles(t)) for d, t, *_ in rows}


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one"), (7, long), (8, long + " end"),
            (8, long + " end"), (None, "one two"), (None, "alone here"), (9, "É a b c d e"), (10, "é a b c d e")]
    got = near_duplicates(spark.createDataFrame([(d, t, None, None) for d, t in rows], SCHEMA)).collect()
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in got), key=str)
    assert found == sorted([(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False),
                            (6, 1, 6, True), (7, 49_996, 7, True), (8, 49_997, 7, False), (8, 49_997, 7, False),
                            (0, 1, 4, False), (0, 1, None, True), (9, 2, 9, True), (10, 2, 10, True)], key=str)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_chain(spark):
    chain = [(i + 1, i) for i in range(200)] + [(500, 500), (None, 3), (900, 901), (901, 900)]
    got = components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(201)} | {500: 500, 900: 900, 901: 900}
    assert len(got) == 204


def test_one_document_of_each_group_stays(spark):
    rows = edited_copies(4, 10, 5)
    rows = [(1000 - i, *r[1:]) for i, r in enumerate(rows)]
    groups = all_pairs(rows)
    extra = [rows[0], (None, "alone in here", None, None), (None, None, None, None), (None, rows[1][1], None, None)]
    docs = spark.createDataFrame(rows + extra, SCHEMA)
    got = without_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(str(r.doc_id) for r in got.collect()) == sorted([*map(str, set(groups.values())), "None", "None"])
