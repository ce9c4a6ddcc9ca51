"""Shards cut along a Hilbert curve, so files can be skipped by several columns at once.

Each column is quantised to cells of about equal row counts, the cells' coordinates give
a position on a Hilbert curve, and the rows in curve order are cut into runs of equal
length. Neighbours on the curve are close in every dimension, which keeps each shard's
minimum and maximum narrow. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import stage
from larder.operators.numbering import dense_index

#: Cells per dimension: 2 to this power.
BITS = 6

# Hilbert transform of an array x of cell coordinates (Skilling 2004): from the highest
# bit down, mirror or swap the lower bits of the first axis and each other axis.
_TURN = """
aggregate(sequence({bits} - 1, 1, -1), {x}, (x, level) ->
  aggregate(sequence(0, {n} - 1), x, (a, i) ->
    if((shiftright(a[i], level) & 1) = 1,
       transform(a, (v, j) -> if(j = 0, v ^ (shiftleft(1, level) - 1), v)),
       transform(a, (v, j) -> if(j = i or j = 0,
                                 if(i = 0, v, v ^ ((a[0] ^ a[i]) & (shiftleft(1, level) - 1))), v)))))
"""
# Gray code: xor with the axes before, then with the parity of the last axis's higher bits.
_GRAY = "transform({x}, (v, j) -> aggregate(slice({x}, 1, j + 1), 0, (s, w) -> s ^ w))"
_PARITY = ("aggregate(sequence(1, {bits} - 1), 0, (t, level) -> "
           "t ^ if((shiftright({x}[{n} - 1], level) & 1) = 1, shiftleft(1, level) - 1, 0))")
_INTERLEAVE = """
aggregate(sequence({bits} - 1, 0, -1), 0L, (h, level) ->
  aggregate({x}, h, (s, v) -> shiftleft(s, 1) | (shiftright(v ^ {t}, level) & 1)))
"""


def with_hilbert_index(df: DataFrame, cells: Sequence[str], name: str, bits: int = BITS) -> DataFrame:
    """Add the position (long) of each row's cell on the Hilbert curve through all cells.

    ``cells`` are int columns from 0 to 2**bits - 1; bits times columns is at most 62.
    """
    n, x = len(cells), "_hilbert"  # the name must differ from the expressions' lambda variables
    return (df.withColumn(x, F.array(*cells))
              .withColumn(x, F.expr(_TURN.format(x=x, n=n, bits=bits)))
              .withColumn(x, F.expr(_GRAY.format(x=x)))
              .withColumn(x, F.struct(F.col(x).alias("x"), F.expr(_PARITY.format(x=x, n=n, bits=bits)).alias("t")))
              .withColumn(name, F.expr(_INTERLEAVE.format(x=f"{x}.x", t=f"{x}.t", bits=bits))).drop(x))


def _with_rank(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the place (double) of each row's string among the column's distinct values; null has none."""
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("_value")).distinct()
    ranks = stage(dense_index(values, ["_value"], name).select("_value", F.col(name).cast("double").alias(name)), "ranks")
    return df.join(ranks, F.col(column) == F.col("_value"), "left").drop("_value")


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], tie_break: Sequence[str], shards: int = 16,
                   bits: int = BITS) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (0, 1, ... within the shard) to every row.

    Shard sizes differ by one row at most. ``dimensions`` are numeric, timestamp or
    string columns, a null sorts before every value; rows of one cell are ordered by
    ``tie_break``, so a cell with a third of all rows is cut like any other run. Rows
    that agree in all of these can take any order among themselves. Existing columns
    named shard or slot are replaced, others stay. An empty table stays empty.
    """
    kinds = dict(df.dtypes)
    axes = [f"_axis{i}" for i in range(len(dimensions))]
    rows = df.withColumns({a: F.col(c).cast("double") for a, c in zip(axes, dimensions) if kinds[c] != "string"}).drop("shard", "slot")
    if "string" in map(kinds.get, dimensions):
        rows = stage(rows, "rows")
    for a, c in zip(axes, dimensions):
        if kinds[c] == "string":
            rows = _with_rank(rows, c, a)
    rows = stage(rows, "axes")
    cuts = [i / (2**bits - 1) for i in range(1, 2**bits - 1)]
    total, *bounds = rows.agg(F.count(F.lit(1)), *(F.percentile_approx(a, cuts, 10_000) for a in axes)).first()
    cells = {a: F.when(F.col(a).isNull(), 0).otherwise(1 + sum(
                 ((F.col(a) > b).cast("int") for b in sorted(set(bound or []))), F.lit(0)))
             for a, bound in zip(axes, bounds)}
    placed = with_hilbert_index(rows.withColumns(cells), axes, "_curve", bits).drop(*axes)
    numbered = dense_index(placed, ["_curve", *tie_break], "_place")
    return _cut(numbered, total, shards).drop("_curve", "_place")


def _cut(numbered: DataFrame, total: int, shards: int) -> DataFrame:
    """Runs of equal length: the first ``total % shards`` shards have one row more."""
    short, longer = divmod(total, shards)
    edge = longer * (short + 1)
    place = F.col("_place")
    late = place >= edge
    return (numbered.withColumn("shard", F.when(late, longer + F.expr(f"(_place - {edge}) div {max(short, 1)}"))
                                          .otherwise(F.expr(f"_place div {short + 1}")).cast("int"))
                    .withColumn("slot", F.when(late, (place - edge) % max(short, 1)).otherwise(place % (short + 1))))


def document_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, along source, language and text size.

    size is the text's UTF-8 bytes plus 1 (null: none plus 1), text_crc32 the checksum
    of those bytes. law names what the cut holds equal.
    """
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    narrow = docs.select("doc_id", "source", "lang", (F.octet_length(data) + 1).cast("long").alias("size"),
                         F.crc32(data).alias("text_crc32"))
    placed = hilbert_shards(narrow, ["source", "lang", "size"], ["doc_id", "text_crc32", "size"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
