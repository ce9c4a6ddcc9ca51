"""A bigram language model with deleted interpolation, counted and applied in blocks.

The probability of a word mixes two estimates: its share among the words seen after the
previous one, and its smoothed share among all words. How far the first is trusted
depends on how often the previous word was seen; expectation-maximisation learns one
weight per such frequency class, on counts from which each word's own occurrence is
taken out ("deleted"), so every training word serves as held-out data.

Counts grow with the corpus and are never gathered in one place. Documents are dealt
into blocks; a block asks for the counts of its distinct words and word pairs with one
packed row per key range, the range's task adds up what all blocks have counted and
answers each. A frequent word costs one entry per block, not one row per occurrence.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import stage
from larder.llm.toxicity import fold
from larder.llm.words import scramble, word_hashes

BLOCK_BYTES = 16 << 20
#: Frequency classes of the previous word (powers of four), and steps of a decade for ratios.
CLASSES, BINS, DECADES = 16, 4096, 12
_END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _pack(counts: np.ndarray) -> bytes:
    """Counts as one byte each; those from 255 follow in full."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype(np.int64).tobytes()


def _unpack(data: bytes, n: int) -> np.ndarray:
    out = np.frombuffer(data, np.uint8, n).astype(np.int64)
    out[out == 255] = np.frombuffer(data, np.int64, offset=n) if n else 0
    return out


class Block:
    """The tokens of a block's documents; every text ends with an end token."""

    def __init__(self, texts: pd.Series) -> None:
        hashed = [np.append(word_hashes(text.lower()), _END) for text in texts]
        self.sizes = np.array([len(h) for h in hashed])
        self.starts = np.cumsum(self.sizes) - self.sizes
        words = np.concatenate(hashed)
        before = np.roll(words, 1)  # a text's first word follows an end
        before[self.starts] = _END
        self.words, self.word = np.unique(scramble(words), return_inverse=True)
        self.pairs, self.pair = np.unique(scramble(scramble(before) * _STEP + words), return_inverse=True)
        self.before = np.roll(self.word, 1)
        self.before[self.starts] = np.searchsorted(self.words, scramble(np.array([_END])))[0]


def _asks(ranges: int):
    """A block's distinct keys and how often its training texts have them, by key range.

    Words and pairs have their own ranges, so both keep all 64 bits; those of pairs follow.
    """
    shift = np.uint64(64 - ranges.bit_length() + 1)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows["data"])
        learnt = np.repeat(rows["learnt"].to_numpy(bool), block.sizes)
        bounds = np.arange(1, ranges, dtype=np.uint64) << shift if ranges > 1 else np.empty(0, np.uint64)
        out = []
        for first, keys, places in ((0, block.words, block.word), (ranges, block.pairs, block.pair)):
            counts = np.bincount(places[learnt], minlength=len(keys))
            edges = np.searchsorted(keys, bounds)
            for at, (part, n) in enumerate(zip(np.split(keys, edges), np.split(counts, edges)), first):
                if len(part):
                    out.append((at, rows["block"].iloc[0], part.tobytes(), _pack(n)))
        return pd.DataFrame(out, columns=["range", "block", "keys", "counts"])
    return run


def _answers(ranges: int):
    """The corpus-wide counts of one key range, for each block in the order it asked."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
        sizes = [len(k) for k in keys]
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([_unpack(c, n) for c, n in zip(rows["counts"], sizes)])
        total = np.bincount(places, counts, len(distinct)).astype(np.int64)
        out = pd.DataFrame({"range": rows["range"], "block": rows["block"],
                            "totals": [_pack(t) for t in np.split(total[places], np.cumsum(sizes)[:-1])], "size": sizes, "types": 0, "tokens": 0})
        if rows["range"].iloc[0] < ranges:
            out.loc[out.index[0], ["types", "tokens"]] = int((total > 0).sum()), int(total.sum())
        return out
    return run


def _ratio(pair: np.ndarray, before: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Frequency class of the previous word, and the two estimates' ratio (0: pair not seen)."""
    kind = np.where(before > 0, 1 + np.log2(np.maximum(before, 1)) // 2, 0).clip(0, CLASSES - 1).astype(np.uint8)
    return kind, np.where((pair > 0) & (before > 0), pair / np.maximum(before, 1) / share, 0.0)


def _histogram(kind: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Tokens by class and fine step of the ratio, from which the mixture weights are learnt."""
    seen = ratio > 0
    step = np.round((np.log10(np.where(seen, ratio, 1)) + DECADES) * (BINS - 2) / (2 * DECADES)).clip(0, BINS - 2) + 1
    return np.bincount(kind.astype(np.int64) * BINS + np.where(seen, step, 0).astype(np.int64), minlength=CLASSES * BINS)


def _measured(types: int, tokens: int):
    def run(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("range")
        total = np.concatenate([_unpack(t, n) for t, n in zip(answers["totals"], answers["size"])])
        block = Block(rows["data"])
        word, pair, before = total[block.word], total[len(block.words) + block.pair], total[block.before]
        scale = tokens + 0.5 * (types + 1)
        share = (word + 0.5) / scale
        out = pd.DataFrame({"doc_id": rows["doc_id"], "learnt": rows["learnt"], "n_tokens": block.sizes})
        out["n_known"] = np.add.reduceat((word > 0).astype(np.int64), block.starts)
        out["base_score"] = np.add.reduceat(np.log10(share), block.starts)
        for name, values in zip(("kinds", "ratios"), _ratio(pair, before, share)):
            out[name] = [v.tobytes() for v in np.split(values, block.starts[1:])]
        learnt = np.repeat(rows["learnt"].to_numpy(bool), block.sizes)
        deleted = _histogram(*_ratio(pair[learnt] - 1, before[learnt] - 1, (word[learnt] - 0.5) / scale))
        used = np.flatnonzero(deleted)
        out["deleted"] = None
        out.at[out.index[0], "deleted"] = np.stack([used, deleted[used]]).astype(np.int64).tobytes()
        return out
    return run


def mixture_weights(deleted: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Per frequency class, the weight of the pair estimate that makes the deleted counts likeliest.

    A class without counts gets none: an unseen word has no pair estimate, and single-word
    shares alone add up to one.
    """
    ratio = _ratios()
    weights = np.where(deleted.reshape(CLASSES, BINS).any(axis=1), 0.5, 0.0)
    for kind, counts in enumerate(deleted.reshape(CLASSES, BINS)):
        for _ in range(rounds if counts.any() else 0):
            mixed = weights[kind] * ratio
            weights[kind] = np.average(mixed / (mixed + 1 - weights[kind]), weights=counts).clip(0, 1 - 1e-6)
    return weights


def _ratios() -> np.ndarray:
    return np.concatenate([[0.0], 10 ** (np.arange(BINS - 1) * 2 * DECADES / (BINS - 2) - DECADES)])


def model_scores(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under the model, and under single-word shares alone.

    Learns from the documents whose id falls outside one of five folds (held_out). Returns
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    and score. Null and empty texts consist of the end token. A row without a doc_id is
    learnt from. Words differ by anything but the case of ASCII letters.
    """
    learnt = F.coalesce(fold("doc_id", 5) != 1, F.lit(True))
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    ranges = 1 << int(blocks - 1).bit_length()
    dealt = docs.select("doc_id", learnt.alias("learnt"), data.alias("data"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    asked = dealt.groupBy("block").applyInPandas(_asks(ranges), "range long, block long, keys binary, counts binary")
    answers = stage(asked.groupBy("range").applyInPandas(
        _answers(ranges), "range long, block long, totals binary, size long, types long, tokens long"), "counts")
    types, tokens = answers.agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    kind = dict(docs.dtypes)["doc_id"]
    measured = stage(dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        _measured(types, tokens), f"doc_id {kind}, learnt boolean, n_tokens long, n_known long, base_score double, kinds binary, ratios binary, deleted binary"), "ratios")
    deleted = np.zeros(CLASSES * BINS)
    for row in measured.where("deleted is not null").select("deleted").toLocalIterator():  # one small histogram per block
        used, counts = np.frombuffer(row.deleted, np.int64).reshape(2, -1)
        deleted[used] += counts
    weights = mixture_weights(deleted)

    @F.pandas_udf("double")
    def gained(kinds: pd.Series, ratios: pd.Series) -> pd.Series:
        weight = (weights[np.frombuffer(k, np.uint8)] for k in kinds)
        return pd.Series([np.log10(w * np.frombuffer(r) + 1 - w).sum() for w, r in zip(weight, ratios)], dtype=float)
    return measured.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                           "base_score", (F.col("base_score") + gained("kinds", "ratios")).alias("score"))
