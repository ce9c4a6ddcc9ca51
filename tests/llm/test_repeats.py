"""Suffix arrays and removed repeats against plain versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from larder.llm.repeats import repeat_digests, without_repeats
from larder.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, k1 string, n_chars long"


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(1)
    for _ in range(300):
        s = rng.integers(1, rng.integers(2, 6), rng.integers(0, 50))
        assert suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


def plain(rows, n=200):
    count = Counter(d[i:i + n] for _, t in rows for d in ((t or "").encode(),) for i in range(len(d) - n + 1))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - n + 1):
            if count[data[i:i + n]] > 1:
                gone[i:i + n] = b"\1" * n
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_corpus():
    """Random texts with shared passages around the limit of 200 bytes, runs, copies and edited copies."""
    rng = random.Random(6)
    text = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    passages = [text(n) for n in (150, 190, 199, 200, 230, 700)]
    rows = []
    for i in range(120):
        parts = [text(rng.randint(0, 300))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randint(0, 40) * (rng.random() < 0.5)
            parts += [p[a:], text(rng.randint(0, 300))]
        rows.append((i, "".join(parts)))
    copy = rows[0][1] + text(900)
    rows += [(200 + i, copy[:i * 40] + "#" + copy[i * 40:]) for i in range(20)]
    rows += [(300, "x" * 900), (301, "ab" * 150), (302, None), (303, ""), (304, "y" * 199), (305, "y" * 199), (None, copy)]
    rows += [rows[3], rows[4], rows[4]]
    return rows


@pytest.mark.parametrize("max_stretches", [5000, 3])
def test_equals_counting_all_windows(spark, max_stretches):
    rows = made_up_corpus()
    docs = spark.createDataFrame([(d, t, None, 0) for d, t in rows], SCHEMA).repartition(5)
    got = repeat_digests(docs, max_stretches=max_stretches).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain(rows)


def test_cut_texts_and_empty_table(spark):
    rng = random.Random(8)
    shared, own = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(2))
    docs = spark.createDataFrame([(1, "A" + shared, "x", 0), (2, shared + "É" + own, None, 0), (3, None, None, None)], SCHEMA)
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert [got[i].text for i in (1, 2, 3)] == ["A", "É" + own, None]
    assert [got[i].n_chars for i in (1, 2)] == [1, 301] and got[1].k1 == "x"
    assert repeat_digests(docs.limit(0)).collect() == [] and without_repeats(docs.limit(0)).collect() == []
