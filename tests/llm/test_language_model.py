"""Counts against a plain model, and held-out likelihood."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from larder.llm import language_model
from larder.llm.language_model import model_scores

SCHEMA = "doc_id long, text string, block string"


def made_up_texts():
    """Sentences in which some words always follow others."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    after = {w: rng.choices(words, k=3) for w in words}
    rows = []
    for i in range(500):
        text = [rng.choice(words)]
        for _ in range(rng.randint(0, 80)):
            text.append(rng.choice(after[text[-1]]) if rng.random() < 0.7 else rng.choice(words))
        rows.append((i, " ".join(w.upper() if rng.random() < 0.1 else w for w in text)))
    return rows + [(1000, None), (1001, ""), (1002, "É é \n É"), (None, "unseen"), rows[3], rows[3]]


@pytest.mark.parametrize("block_bytes", [16 << 20, 3000])
def test_equals_plain_counts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    rows = made_up_texts()
    held = lambda d: d is not None and zlib.crc32(str(d).encode()) % 5 == 1
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    count = Counter(w for d, t in rows if not held(d) for w in tokens(t))
    total = sum(count.values())
    got = model_scores(spark.createDataFrame([(*r, None) for r in rows], SCHEMA)).collect()
    want = sorted(((d, held(d), len(tokens(t)), sum(count[w] > 0 for w in tokens(t)), total,
                    round(sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in tokens(t)), 6)) for d, t in rows), key=str)
    assert sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got), key=str) == want
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_score_is_the_exact_mixture(spark, monkeypatch):
    monkeypatch.setattr(language_model, "mixture_weights", lambda deleted: np.full(language_model.CLASSES, 0.3))
    rows = made_up_texts()
    tokens = lambda t: [None, *(t or "").encode().lower().split(), None]
    got = model_scores(spark.createDataFrame([(*r, None) for r in rows], SCHEMA)).collect()
    learnt = [tokens(t) for d, t in rows if d is None or zlib.crc32(str(d).encode()) % 5 != 1]
    count, pairs = Counter(w for t in learnt for w in t[1:]), Counter(p for t in learnt for p in pairwise(t))
    share = lambda w: (count[w] + 0.5) / (count.total() + 0.5 * (len(count) + 1))
    want = {d: sum(math.log10(0.3 * pairs[a, b] / max(count[a], 1) + 0.7 * share(b)) for a, b in pairwise(tokens(t))) for d, t in rows}
    assert all(math.isclose(r.score, want[r.doc_id], rel_tol=1e-9) for r in got)


def test_words_with_like_hashes_are_told_apart(spark):
    """The made-up words of a line have hashes that agree in their first 47 bits."""
    alike = [("w19420908", "w12140751"), ("w8353100", "w26944065"), ("w13694037", "w14908680"), ("w28696314", "w387242")]
    unseen = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 5 == 1)
    rows = [(None, " ".join(a for a, _ in alike), None), (unseen, " ".join(b for _, b in alike), None)]
    got = {r.doc_id: r.n_known for r in model_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {None: 5, unseen: 1}  # the end of a text counts as a token


def test_empty(spark):
    assert model_scores(spark.createDataFrame([], SCHEMA)).collect() == []


def test_mixture_weights():
    """Pairs that are always as likely as predicted get all weight, those never seen again none."""
    counts = np.zeros((language_model.CLASSES, language_model.BINS))
    counts[1, 0], counts[2, -1], counts[3, 0] = 50, 70, 50
    likely = int(np.searchsorted(language_model._ratios(), 4.0))
    counts[3, likely] = 50
    weights = language_model.mixture_weights(counts.ravel())
    assert weights[0] == weights[4] == 0 and weights[1] < 1e-6 and weights[2] > 0.99
    grid = np.linspace(0.001, 0.999, 999)
    best = grid[np.argmax(50 * np.log(1 - grid) + 50 * np.log(1 - grid + grid * language_model._ratios()[likely]))]
    assert abs(weights[3] - best) < 0.002
