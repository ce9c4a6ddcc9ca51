"""Recall against all distances, and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from larder.llm.neighbours import PROBES, TABLES, cells, nearest, probed_cells, turned

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, k=10):
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    out = {}
    for i in np.flatnonzero(ids % 100 == 0):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        out[ids[i]] = [(int(ids[j]), d[j]) for j in np.lexsort((ids, d)) if j != i][:k]
    return out


def test_turning_keeps_lengths():
    x = np.random.default_rng(1).normal(size=(5, 48))
    assert np.allclose(np.linalg.norm(turned(x, 3), axis=1), 64**1.5)  # each of three transforms stretches by the root of 64


def test_recall_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 32))
    rows = [(i, (centres[i % 20] + rng.normal(size=32)).tolist(), None) for i in range(4000)]
    rows += [(5000 + i, rows[100][1], None) for i in range(300)]
    odd = [(9000, None, None), (9100, [0.0] * 32, None), (9200, [float("nan")] * 32, None), (9300, [None] * 32, None),
           (9400, [float("inf")] + [1.0] * 31, None), (None, rows[0][1], None), rows[7]]
    got = nearest(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 100 == 0).collect()
    want, found = exact(rows), {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.keys() == want.keys() and all(len(f) == 10 for f in found.values())
    assert [i for i, _ in found[100]] == [5000 + i for i in range(10)]
    hits = sum(len(set(f) & set(want[q])) for q, f in found.items())
    assert hits >= 0.9 * 10 * len(want)


def test_probed_cells_hold_a_small_part(spark):
    """On random directions, the hardest case, queries meet a third of the vectors and most of the nearest."""
    x = np.random.default_rng(4).normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    queries = x[:40] + np.random.default_rng(5).normal(size=(40, 64)) * 0.08
    met = np.zeros((40, 3000), int)
    for table in range(TABLES):
        first, second = cells(x, table)
        for i, probed in enumerate(probed_cells(queries, table, PROBES)):
            assert sum(map(len, probed.values())) == PROBES
            for axis, others in probed.items():
                met[i] += (first == axis) & np.isin(second, others)
    assert met.sum() < 0.4 * met.size
    assert np.mean([met[i, i] > 0 for i in range(40)]) > 0.95


def test_small_tables_are_exact(spark):
    rng = np.random.default_rng(3)
    rows = [(i * 50, rng.normal(size=7).tolist(), None) for i in range(6)]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == sorted((q, n + 1, i) for q, f in exact(rows).items() for n, (i, _) in enumerate(f))
    assert nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 100 == 0).collect() == []
