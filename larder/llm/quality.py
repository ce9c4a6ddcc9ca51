"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

Every rule compares one measure of a text with a cutoff. The cutoffs form a fixed
sequence of steps, rule after rule and from the loosest to the strictest, and each step
rejects what the steps before it reject and more. Labelled documents decide, per
stratum, how many steps apply: an exact binomial test must show that all of them
together reject less than ``false_rejection`` of the good documents. Testing stops at
the first failure, so a stratum needs no correction for its many steps, and splitting
``error`` over the strata keeps the chance of any wrong guarantee below it. A stratum
with too few labels to prove the first step rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import stage
from larder.llm.words import ngram_hashes, utf8, word_hashes

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 8


def _rules() -> dict[str, tuple[Column, tuple[float, ...]]]:
    """Rule name to its measure and cutoffs; a text over the cutoff is rejected.

    The order is that of the tests, so rules that good texts often break stand last.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols": (F.col("n_symbols") / chars, (0.01, 0.02, 0.05, 0.1, 0.2, 0.4)),
        "repeated_lines": (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), (0.05, 0.1, 0.2, 0.3, 0.5, 0.7)),
        "repeated_words": (F.col("n_repeat_words") / words, (0.02, 0.05, 0.1, 0.15, 0.2, 0.3)),
        "long_words": (chars / words, (8.0, 10.0, 12.0, 15.0, 20.0, 40.0)),
        "few_words": (1 / words, (1 / 200, 1 / 100, 1 / 80, 1 / 60, 1 / 40, 1 / 30)),
    }


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_lines with a word, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = word_hashes(utf8(text))
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = ngram_hashes(words, WINDOW)
    covered = 0
    if len(windows) > 1:
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        if same.any():
            steps = np.zeros(len(words) + 1, np.int64)
            starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            np.add.at(steps, starts, 1)
            np.add.at(steps, starts + WINDOW, -1)
            covered = int(np.count_nonzero(np.cumsum(steps)))
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), covered)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([measure(t.as_py()) for t in batch.column(2)], np.int64).reshape(-1, len(MEASURES))
        yield pa.record_batch([batch.column(0), batch.column(1), *(pa.array(v) for v in values.T)],
                              names=["doc_id", "stratum", *MEASURES])


def at_most_probability(k: int, n: int, rate: float) -> float:
    """P(X <= k) for X binomial with n draws at ``rate``; 1 where k is at or over the mean."""
    if n == 0 or k >= n * rate:
        return 1.0
    log = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
           + k * math.log(rate) + (n - k) * math.log1p(-rate))
    term, total = math.exp(log), 0.0
    while term > total * 1e-16 and k >= 0:  # below the mean the terms fall towards 0
        total += term
        term *= k / (n - k + 1) * (1 - rate) / rate
        k -= 1
    return total


def _steps() -> list[tuple[Column, float]]:
    """The measures and cutoffs in the order in which they are tested."""
    return [(value, cut) for value, cuts in _rules().values() for cut in sorted(cuts, reverse=True)]


def proven_steps(measured: DataFrame, labels: DataFrame, false_rejection: float, error: float) -> DataFrame:
    """(stratum, steps): how many steps to apply, the proven number that best tells bad from good texts.

    ``measured`` has doc_id, stratum and step, the first step that rejects the text.
    ``labels`` has doc_id and quality (1: good); null labels don't count, and a document
    with several labels is good only if all say so.
    """
    tried = len(_steps())
    truth = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    over = [F.sum(((F.col("step") <= i) & (F.col("good") == good)).cast("long")).alias(f"over_{i}_{good}")
            for i in range(tried) for good in (0, 1)]
    counts = (measured.join(truth, "doc_id").groupBy("stratum")
                      .agg(F.sum((F.col("good") == 1).cast("long")).alias("n_good"),
                           F.sum((F.col("good") == 0).cast("long")).alias("n_bad"), *over))
    counts = stage(counts, "label-counts")
    share = error / max(1, counts.count())

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            chosen = []
            for _, row in frame.iterrows():
                best, steps = 0.0, 0
                for i in range(tried):
                    if at_most_probability(int(row[f"over_{i}_1"]), int(row["n_good"]), false_rejection) > share:
                        break
                    gain = row[f"over_{i}_0"] / max(row["n_bad"], 1) - row[f"over_{i}_1"] / row["n_good"]
                    if gain > best:
                        best, steps = gain, i + 1
                chosen.append(steps)
            yield frame[["stratum"]].assign(steps=chosen)
    return counts.mapInPandas(choose, "stratum string, steps int")


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                     false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """doc_id, the text's measures, base_failed, and kept.

    base_failed marks texts of under 20 words or with over 30 % of their words in
    repeated 8-word windows; they are never kept. Others are kept unless a step that is
    proven for their stratum rejects them. Null and empty texts have no words and
    fail. Rows without a stratum form one of their own. Further columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(stratum).cast("string").alias("stratum"),
                         "text")
    schema = "doc_id long, stratum string, " + ", ".join(f"{m} long" for m in MEASURES)
    steps = _steps()
    first = F.coalesce(*(F.when(value > cut, i) for i, (value, cut) in enumerate(steps)), F.lit(len(steps)))
    measured = stage(source.mapInArrow(_measured, schema), "measures").withColumn("step", first)
    proven = proven_steps(measured, labels, false_rejection, error).withColumnRenamed("stratum", "of")
    rejected = F.coalesce(F.col("step") < F.col("steps"), F.lit(False))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.join(proven, F.col("stratum").eqNullSafe(F.col("of")), "left")
                    .select("doc_id", *MEASURES, failed.alias("base_failed"), (~failed & ~rejected).alias("kept")))
