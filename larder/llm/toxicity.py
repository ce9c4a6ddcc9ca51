"""Toxicity by a support vector machine over a subsequence string kernel.

The kernel compares two words by the character triples they share in order, with up to
three other characters in between; every gap halves a triple's weight. An insult with
inserted or changed characters thus stays close to the plain one. Landmark words stand
for the whole kernel (Nyström method): those whose presence best tells toxic training
texts from others. A text is described by its closest word to each landmark and by how
many words come close, and a linear machine on the landmarks' eigenbasis separates them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.memory import release_unused
from larder.llm.staging import stage

#: Labelled texts to learn from at most; scoring covers every text.
MAX_TRAINING_TEXTS = 20_000
LANDMARKS = 64
GAP_WEIGHT = 0.5
#: Word beginnings of these lengths can be landmarks too, for insults with many endings.
_STEMS = (5, 6, 7)
_OFFSETS = [(a, b) for a in range(1, 5) for b in range(a + 1, 6)]
_CLOSE, _WIDTH, _REMEMBERED = (0.6, 0.75, 0.9), 32, 200_000
_POOLS = 1 + len(_CLOSE)  # the closest word, and how many words reach each closeness
_EDGES = " \t\n\v\f\r.,;:!?\"'()[]{}#*$%&|<>@-_=+~^/\\"


def _points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)


class WordKernel:
    """Normalised kernel values between any words and fixed landmark words.

    Every character of the landmarks has a code of its own. All others share one: no
    landmark holds them, so they match nothing.
    """

    def __init__(self, landmarks: list[str]) -> None:
        alphabet = np.unique(_points(landmarks))
        self.letters = np.full(0x110000, len(alphabet) + 1, np.int64)
        self.letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self.start = len(alphabet) + 2
        self.bits = self.start.bit_length()
        triples = list(self._triples(landmarks))
        self.known = np.unique(np.concatenate([codes.ravel() for codes, _ in triples]))
        self.known = self.known[self.known > 0]
        self.place = None
        if self.bits <= 8:  # a table of all triples is small then
            self.place = np.zeros(1 << 3 * self.bits, np.int32)
            self.place[self.known] = np.arange(1, len(self.known) + 1)
        weights = np.zeros((len(self.known) + 1, len(landmarks)), np.float32)
        norm = np.zeros(len(landmarks))
        for codes, weight in triples:
            row, at = np.nonzero(codes)
            np.add.at(weights, (self._places(codes[row, at]), row), weight)
            norm += weight**2 * np.count_nonzero(codes, axis=1)
        self.weights = (weights / np.sqrt(np.maximum(norm, 1e-9))).astype(np.float32)
        self.most = self.weights.max(axis=1)

    def _triples(self, words: list[str]) -> Iterator[tuple[np.ndarray, float]]:
        """For each pair of gaps: the code of the triple at each position (0: past the end), and its weight.

        A marker for its start comes before each word.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.zeros((len(words), int(lengths.max(initial=0)) + 6), np.int32 if self.bits <= 10 else np.int64)
        letters = self.letters[_points(words)]
        row = np.repeat(np.arange(len(words)), lengths)
        codes[row, np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1] = letters
        codes[:, 0] = self.start
        span = codes.shape[1] - 5
        for a, b in _OFFSETS:
            last = codes[:, b:b + span]
            yield (np.where(last > 0, codes[:, :span] << 2 * self.bits | codes[:, a:a + span] << self.bits | last, 0),
                   GAP_WEIGHT ** (b - 2))

    def _places(self, codes: np.ndarray) -> np.ndarray:
        """The row of each triple in the landmarks' weights; 0 if none has it."""
        if self.place is not None:
            return self.place[codes]
        at = np.searchsorted(self.known, codes)
        return np.where(self.known[np.minimum(at, len(self.known) - 1)] == codes, at + 1, 0)

    def __call__(self, words: list[str], floor: float = 0.0) -> np.ndarray:
        """One row of kernel values, 0 to 1, per word; longer words count as overlapping parts.

        A word whose values are all under ``floor`` may get zeros. Each triple's highest
        weight in any landmark shows that for most words without working out every value.
        """
        out = np.zeros((len(words), self.weights.shape[1]), np.float32)
        long = [i for i, w in enumerate(words) if len(w) > _WIDTH]
        for i in long:
            word = words[i]
            for start in range(0, len(word), 4096):
                parts = [word[j:j + _WIDTH] for j in range(start, min(start + 4096, len(word)), _WIDTH // 2)]
                out[i] = np.maximum(out[i], self(parts, floor).max(axis=0))
        short = np.array([i for i, w in enumerate(words) if len(w) <= _WIDTH], np.int64)
        for start in range(0, len(short), 5_000):
            rows = short[start:start + 5_000]
            norm, bound, found = np.zeros(len(rows)), np.zeros(len(rows)), []
            for codes, weight in self._triples([words[i] for i in rows]):
                norm += weight**2 * np.count_nonzero(codes, axis=1)
                places = self._places(codes)
                bound += weight * self.most[places].sum(axis=1)
                found.append((places, weight))
            norm = np.sqrt(np.maximum(norm, 1e-9))
            able = np.flatnonzero(bound >= 0.999 * floor * norm)  # a little less, for rounding
            for places, weight in found:
                row, at = np.nonzero(places := places[able])
                if len(row):
                    first = np.flatnonzero(np.diff(row, prepend=-1))
                    out[rows[able[row[first]]]] += weight * np.add.reduceat(self.weights[places[row, at]], first, axis=0)
            out[rows] /= norm[:, None]
        return np.minimum(out, 1)


class Describer:
    """Texts to landmark features; it remembers the words that it has met."""

    def __init__(self, landmarks: list[str]) -> None:
        self.kernel = WordKernel(landmarks)
        self.known: dict[str, int] = {}
        self.rows = np.zeros((0, len(landmarks)), np.float32)

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        split = [(text or "").lower().split() for text in texts]
        if len(self.known) > _REMEMBERED:
            self.known, self.rows = {}, self.rows[:0]
        new = list({w for words in split for w in words if w not in self.known})
        least = _CLOSE[0] / 2
        values = self.kernel([w.strip(_EDGES) for w in new], least)
        near = values.max(axis=1, initial=0) >= least
        places = np.where(near, np.cumsum(near) - 1 + len(self.rows), -1)
        self.known.update(zip(new, places.tolist()))
        self.rows = np.concatenate([self.rows, values[near]])
        out = np.zeros((len(texts), _POOLS * self.rows.shape[1]), np.float32)
        for i, words in enumerate(split):
            found = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            found = self.rows[found[found >= 0]]
            if len(found):
                out[i] = np.concatenate([found.max(axis=0), *(np.log1p((found >= c).sum(axis=0)) for c in _CLOSE)])
        return out


@dataclass
class Model:
    landmarks: list[str]
    basis: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probabilities of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * _decide(features @ self.basis, self.weights) + self.shift, -30, 30)))


def _decide(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def _machine(x: np.ndarray, y: np.ndarray, penalty: float = 10.0) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, classes weighed equally)."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    sign = np.where(y, 1.0, -1.0)
    cost = np.where(y, 0.5 / max(y.sum(), 1), 0.5 / max((~y).sum(), 1)) * len(y)
    ridge = penalty * np.eye(x1.shape[1])
    weights = np.zeros(x1.shape[1])
    for _ in range(50):
        inside = sign * (x1 @ weights) < 1
        part = x1[inside] * cost[inside, None]
        new = np.linalg.solve(ridge + part.T @ x1[inside], part.T @ sign[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _sigmoid(values: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn decision values into probabilities (Platt's method)."""
    x = np.column_stack([values, np.ones(len(values))])
    goal = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    at = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (goal - p))
        at += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])


def fit(texts: DataFrame, landmarks: int = LANDMARKS) -> Model:
    """Learn from ``texts`` (text, toxic), at most MAX_TRAINING_TEXTS rows.

    Without both labels there is nothing to tell apart, and every text gets the share of
    toxic labels (0.5 if there are none).
    """
    words = F.split(F.lower("text"), r"\s+")
    stems = [F.transform(words, lambda w, n=n: F.substring(w, 1, n)) for n in _STEMS]
    word = F.explode(F.array_distinct(F.concat(words, *stems))).alias("word")
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    total = texts.agg(F.coalesce(toxic, F.lit(0)), F.coalesce(clean, F.lit(0))).first()
    if 0 in tuple(total):
        share = (total[0] + 1) / (sum(total) + 2)
        return Model(["-"], np.zeros((_POOLS, _POOLS)), np.zeros(_POOLS + 1), 0.0, float(np.log(share / (1 - share))))
    ratio = F.log(((toxic + 0.5) / total[0]) / ((clean + 0.5) / total[1]))
    telling = (texts.select("toxic", word).where("length(word) between 3 and 32").groupBy("word")
                    .agg((toxic * ratio).alias("gain")).orderBy(F.desc("gain"), "word").limit(20 * landmarks).collect())
    words = list(dict.fromkeys(w for r in telling if r.gain > 0 and len(w := r.word.strip(_EDGES)) >= 3)) or ["-"]
    alike = WordKernel(words)(words)
    chosen: list[int] = []
    for i in range(len(words)):
        if len(chosen) < landmarks and (not chosen or alike[i, chosen].max() < 0.8):
            chosen.append(i)
    values, vectors = np.linalg.eigh((alike + alike.T)[np.ix_(chosen, chosen)] / 2)
    root = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    names = [words[i] for i in chosen]
    rows = sorted(_described(texts, names).collect(), key=lambda r: r.order)
    x = np.array([np.frombuffer(r.features, np.float32) for r in rows], float)
    y = np.array([r.toxic == 1 for r in rows])
    basis = np.kron(np.eye(_POOLS), root)
    x = x @ basis
    fold = np.arange(len(y)) % 3
    held = np.zeros(len(y))
    for k in range(3):
        held[fold == k] = _decide(x[fold == k], _machine(x[fold != k], y[fold != k]))
    model = Model(names, basis, _machine(x, y), *_sigmoid(held, y))
    del alike, rows, x
    release_unused()
    return model


def _described(texts: DataFrame, landmarks: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describe = Describer(landmarks)
        for batch in batches:
            features = describe(batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("order"), batch.column("toxic"), pa.array([f.tobytes() for f in features], pa.binary())],
                                  names=["order", "toxic", "features"])
    return texts.select("order", "toxic", "text").mapInArrow(run, "order long, toxic int, features binary")


def score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Add each text's probability of being toxic; null and empty texts get that of a text without words."""
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        describe = Describer(model.landmarks)  # one per task: an idle worker remembers no words
        for texts in parts:
            # A few hundred texts at a time, so that long ones don't pile up as words.
            yield pd.Series(np.concatenate([model.scores(describe(texts.iloc[i:i + 500].tolist())) for i in range(0, len(texts), 500)]
                                           or [np.zeros(0)]))
            release_unused()
        del describe
        release_unused()
    return docs.withColumn(column, F.pandas_udf(run, "double")("text"))


def training_texts(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """(order, toxic, text) of up to MAX_TRAINING_TEXTS labelled documents for which ``usable`` holds.

    Documents with a null label or contradicting ones are left out; which ones are taken
    depends on doc_id alone.
    """
    known = (labels.where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
                   .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most")
                   .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("order"))
                   .orderBy("order").limit(MAX_TRAINING_TEXTS))
    return stage(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").where("text is not null")
                     .dropDuplicates(["doc_id"]).select("order", "toxic", "text"), "training-texts")


def fold(column: str, folds: int) -> Column:
    """A row's fold, from the checksum of its id's decimal digits."""
    return F.crc32(F.col(column).cast("string")) % folds


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (score at or over ``threshold``) of every document.

    A third of the documents, by doc_id, is held out of training. A null doc_id is never
    learnt from.
    """
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = fit(training_texts(docs, labels, ~held_out))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the texts whose toxicity is ``threshold`` or more."""
    model = fit(training_texts(docs, labels, F.coalesce(fold("doc_id", 3) != 1, F.lit(False))))
    return score(docs, model, "_toxicity").where(F.col("_toxicity") < threshold).drop("_toxicity")
