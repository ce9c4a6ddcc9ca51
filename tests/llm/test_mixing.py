"""Targets against a plain loop, and the laws of the mix."""

import random
from collections import defaultdict

import numpy as np
import pytest

from larder.llm.mixing import mixed_counts, mixed_documents, permuted

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def plain_targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_, out = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if 2 * sizes[s] < level * weights[s]}
        if not full:
            return out | {s: level * weights[s] for s in open_}
        for s in full:
            out[s] = 2.0 * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def corpus(spark):
    rng = random.Random(2)
    names = ["b", "a", "é", "Z", None, "c", "empty"]
    rows = []
    for i in range(400):
        source = rng.choices(names, [30, 5, 3, 2, 2, 1, 1])[0]
        n = 0 if source == "empty" else rng.choice([0, 1, 5, 40, 300])
        rows.append((i, None if n == 0 else " \n".join(f"w{i}.{j}" for j in range(n)), None, source, 0, "x"))
    rows += [rows[3]] * 2
    return rows, spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block", [2048, 16])
def test_counts(spark, block):
    rows, docs = corpus(spark)
    got = mixed_counts(docs, block=block).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    source = {r[0]: r[3] for r in rows}
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    want = plain_targets(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]] and r.taken <= 2 * r.size
        assert abs(r.target - want[source[r.doc_id]]) < 1e-6 * (1 + r.target)
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    key = lambda rows: sorted((r.doc_id, r.taken) for r in rows)
    assert key(got) == key(mixed_counts(docs.repartition(7), block=block).collect())


def test_documents_hold_the_words_taken(spark):
    rows, docs = corpus(spark)
    counts, words = defaultdict(int), defaultdict(int)
    for r in mixed_counts(docs, block=16).collect():
        counts[r.doc_id] += r.taken
    texts = {r[0]: (r[1] or "").split() for r in rows}
    mixed = mixed_documents(docs, block=16)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        assert set(r.text.split()) <= set(texts[r.doc_id]) and r.n_chars == len(r.text)
        words[r.doc_id] += len(r.text.split())
    assert words == {d: n for d, n in counts.items() if n}


def test_empty(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixed_counts(docs).collect() == [] and mixed_documents(docs).collect() == []


def test_blocks_are_permuted_at_random():
    for count in (*range(1, 70), 1000, 4097):
        for key in (0, -5, 2**62):
            moved = permuted(np.arange(count), np.full(count, count), np.full(count, key))
            assert sorted(moved) == list(range(count))
            if count >= 50:  # neighbours don't stay neighbours, at one distance or another
                steps = np.diff(moved) % count
                assert np.bincount(steps).max() <= max(8, count // 50)
    huge = permuted(np.arange(5), np.full(5, 10**15), np.arange(5))
    assert len(set(huge)) == 5 and 0 <= huge.min() and huge.max() < 10**15
    assert permuted(np.arange(0), np.arange(0), np.arange(0)).tolist() == []
