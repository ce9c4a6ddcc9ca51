"""Mix sources to target weights by drawing fixed-length blocks of packed words.

Each source's documents are laid end to end in a fixed order and cut into blocks. A
source gets as many slots as its target needs; every slot draws its output shard, so a
shard's source counts are one multinomial draw around the targets, while the totals stay
exact. Slots map to blocks through a pseudorandom permutation of the source's block
numbers, one pass over the source after another, so no block is drawn a third time
before all were drawn twice. Slots, blocks and documents are rows, never lists per source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.memory import release_unused
from larder.llm.staging import stage
from larder.llm.words import WORD_PATTERN, scramble

_ROUNDS = 10
_SLOTS_PER_ROW = 4096


def source_targets(rows: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source (null is one too): source_id, source_size and the target in words.

    The weights repeat over the sources in code-point order, null last. The targets add
    up to ``share`` times all words; none is over ``most`` times its source, what is cut
    off goes to the others by weight.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))
    sizes = (rows.groupBy("source").agg(F.sum("size").alias("source_size"))
                 .withColumn("source_id", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                 .withColumn("weight", weight).withColumn("cap", most * F.col("source_size")))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), "source_id")
    whole = Window.partitionBy()
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    # Words per weight if all sources before this one are full; right for the first that isn't.
    level = ((share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sizes.withColumn("level", level)
                 .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                                                   F.struct(F.col("cap") / F.col("weight"), "source_id", "level"))).over(whole)["level"])
                 .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
                 .select("source", "source_id", "source_size", "target"))


def _laid_out(rows: DataFrame) -> DataFrame:
    """Add ``start``: the words of the same source before this row, in (doc_id, text_key) order.

    Rows are split by range, so a source with most rows is summed by many tasks.
    """
    order = ["source_id", "doc_id", "text_key"]
    ranged = stage(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "word-ranges")
    within = Window.partitionBy("part", "source_id").orderBy("doc_id", "text_key", "row").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("part", "source_id").agg(F.sum("size").alias("words"))
                   .withColumn("offset", F.coalesce(F.sum("words").over(
                       Window.partitionBy("source_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return (ranged.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
                  .join(parts.drop("words"), ["part", "source_id"])
                  .withColumn("start", F.col("start") + F.col("offset")).drop("part", "offset"))


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a permutation of 0 to count - 1, picked by ``key``, sends each index.

    A number is split in two halves that take turns at scrambling each other, which can be
    undone and so is a permutation of all numbers of that many bits. Results of ``count`` or
    more go through again until they are smaller. Nothing is listed, so count may be huge.
    """
    half = np.array([(int(n - 1).bit_length() + 1) // 2 for n in np.atleast_1d(count)], np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, key, limit = index.astype(np.uint64), key.astype(np.int64).view(np.uint64), count.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right, low, bits = out[todo] >> half[todo], out[todo] & mask[todo], mask[todo], half[todo]
        for turn in range(_ROUNDS):
            mixed = scramble(scramble(right + key[todo]) + np.uint64(turn)) >> np.uint64(7)
            left, right = right, left ^ (mixed & low)
        out[todo] = left << bits | right
        todo = todo[out[todo] >= limit[todo]]
    return out.astype(np.int64)


@F.pandas_udf(T.LongType())
def _permuted(index: pd.Series, count: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), count.to_numpy(), key.to_numpy()))


def _slots(targets: DataFrame, block: int, shards: int, seed: int) -> DataFrame:
    """One row per drawn block: source_id, pass, block, words (from the block's start), shard."""
    full = F.expr(f"source_size div {block}")  # whole blocks; a shorter last one ends each pass
    passes = F.expr("wanted div source_size")
    runs = (targets.withColumn("wanted", F.round("target").cast("long")).where("wanted > 0").withColumn("full", full)
                   .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), passes)))
                   .withColumn("wanted", F.least(F.col("source_size"), F.col("wanted") - F.col("pass") * F.col("source_size")))
                   .where("wanted > 0")
                   .withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(wanted - 1) div {block * _SLOTS_PER_ROW}")))))
    last = F.least((F.col("run") + 1) * _SLOTS_PER_ROW - 1, F.expr(f"(wanted - 1) div {block}"))
    slots = (runs.repartition("source_id", "pass", "run")
                 .withColumn("slot", F.explode(F.sequence(F.col("run") * _SLOTS_PER_ROW, last))))
    whole = F.col("slot") < F.col("full")  # the short last block keeps its place
    slots = slots.withColumn("moved", _permuted(F.when(whole, F.col("slot")).otherwise(0), F.greatest("full", F.lit(1)),
                                                F.xxhash64("source_id", "pass", F.lit(seed))))
    moved = F.when(whole, F.col("moved")).otherwise(F.col("slot"))
    return slots.select("source_id", "pass", moved.alias("block"),
                        F.least(F.lit(block), F.col("wanted") - F.col("slot") * block).alias("words"),
                        F.pmod(F.xxhash64("source_id", "pass", "slot", F.lit(seed)), F.lit(shards)).cast("int").alias("shard"))


def draw(rows: DataFrame, targets: DataFrame, block: int = 2048, shards: int = 64, seed: int = 7) -> DataFrame:
    """The stretches of words that the mix takes: row, pass, shard, first, last (exclusive).

    ``rows`` has row (unique), doc_id, text_key, source and size.
    """
    known = rows.join(targets.select(F.col("source").alias("of"), "source_id"), F.col("source").eqNullSafe(F.col("of")))
    laid = _laid_out(known.where("size > 0").select("row", "doc_id", "text_key", "source_id", "size"))
    pieces = laid.withColumn("block", F.explode(F.sequence(F.expr(f"start div {block}"), F.expr(f"(start + size - 1) div {block}"))))
    first = F.greatest(F.col("start"), F.col("block") * block)
    last = F.least(F.col("start") + F.col("size"), F.col("block") * block + F.col("words"))
    return (pieces.join(_slots(targets, block, shards, seed), ["source_id", "block"])
                  .select("row", "pass", "shard", (first - F.col("start")).alias("first"), (last - F.col("start")).alias("last"))
                  .where("last > first"))


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select("row", "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("text").alias("text_key"))


def mixed_counts(docs: DataFrame, **options) -> DataFrame:
    """Per document: size, source_size, target and the words that the mix takes of it.

    Null and empty texts have no words and are not taken. Repeated rows count each on
    their own; an empty table gives an empty result.
    """
    rows = stage(_rows(docs.select("doc_id", "source", "text").withColumn("row", F.monotonically_increasing_id())), "sizes")
    targets = stage(source_targets(rows), "targets")
    taken = draw(rows, targets, **options).groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    known = targets.select(F.col("source").alias("of"), "source_size", "target")
    return (rows.join(stage(taken, "taken"), "row", "left").join(known, F.col("source").eqNullSafe(F.col("of")))
                .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: a row per document and pass that takes words of it.

    A text taken whole stays as it is; of others, the stretches taken are kept, each on
    lines of its own. An n_chars column follows the new text.
    """
    columns = docs.columns
    numbered = stage(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    rows = stage(_rows(numbered), "sizes")
    taken = draw(rows, stage(source_targets(rows), "targets"), **options)
    cuts = stage(taken.groupBy("row", "pass").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cuts"),
                                                  F.sum(F.col("last") - F.col("first")).alias("taken"))
                      .join(rows.select("row", "size"), "row")
                      .select("row", F.when(F.col("taken") < F.col("size"), F.col("cuts")).alias("cuts")), "cuts")
    joined = numbered.join(cuts, "row").drop("row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t if c is None else _stretches(t, c) for t, c in zip(batch.column(at).to_pylist(), batch.column("cuts").to_pylist())]
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["cuts"])
            del texts
            release_unused()
    out = joined.mapInArrow(cut, docs.schema)
    return (out.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in columns else out).select(columns)


def _stretches(text: str, cuts: list[dict]) -> str:
    """The words from first to last of each cut, with what stands between them."""
    merged: list[list[int]] = []
    for cut in cuts:
        if merged and merged[-1][1] == cut["first"]:
            merged[-1][1] = cut["last"]
        else:
            merged.append([cut["first"], cut["last"]])
    spans = [m.span() for m in re.finditer(WORD_PATTERN, text)]
    return "\n".join(text[spans[a][0]:spans[b - 1][1]] for a, b in merged)
