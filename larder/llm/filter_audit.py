"""Which of several filters removes what, in every order they could run.

Each document has the set of filters that it fails. The sets of filters already applied
form a lattice: an order of the filters is a path from the empty set to the full one, and
each edge applies one more filter. What an edge removes depends only on its two ends, so
counts per edge answer every order, and the number of paths through an edge weighs its
removals when a filter's share is summed over all orders.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import stage
from larder.llm.words import WORD_PATTERN


def text_rules(text: Column) -> dict[str, Column]:
    """Failure conditions on one text: A too short, B repetitive, C too many capitals, D symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals > 5 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def paths_through(filters: str) -> dict[tuple[int, int], int]:
    """How many orders pass each edge (filters applied before, as bits; position of the next one).

    Forward counts say in how many orders a state is reached, backward counts in how many
    it is left for the full set; an edge has the product of its ends' counts.
    """
    size = len(filters)
    forward, backward = defaultdict(int, {0: 1}), defaultdict(int, {2**size - 1: 1})
    edges = [(state, i) for state in range(2**size) for i in range(size) if not state >> i & 1]
    for state, i in edges:
        forward[state | 1 << i] += forward[state]
    for state, i in reversed(edges):
        backward[state] += backward[state | 1 << i]
    return {(state, i): forward[state] * backward[state | 1 << i] for state, i in edges}


def order_steps(filters: str) -> list[tuple[str, int, int, int]]:
    """(order, step from 1, filters applied before, position of the step's filter) of every order."""
    rows = []
    for order in permutations(range(len(filters))):
        name, state = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            rows.append((name, step, state, i))
            state |= 1 << i
    return rows


def audit(failures: DataFrame, filters: str, counted: Mapping[str, str]) -> DataFrame:
    """One row per part, order of the filters and step.

    ``failures`` has part (string), failed (bits, the first filter's is 1) and the columns
    that ``counted`` names: each is 0 or 1 and its removed rows are counted under the given
    name. Rows are first counted per part and set of failures, so everything after that is
    as small as the number of parts, however many rows one part has. Adds kept, removed,
    redundant (failing, but removed earlier), unique_fails (failing this filter alone) and
    shapley (the filter's removals summed over all orders).
    """
    spark = failures.sparkSession
    sums = [F.sum(column).alias(column) for column in counted]
    groups = failures.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("rows"), *sums)
    edges = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(i).alias("filter"), F.lit(weight).cast("long").alias("paths"))
                      for (state, i), weight in paths_through(filters).items()])
    crossed = groups.select("*", F.explode(edges).alias("edge")).select("*", "edge.*")
    bit = F.expr("shiftleft(1, filter)")
    present = F.col("failed").bitwiseAND(F.col("state")) == 0
    fails = F.col("failed").bitwiseAND(bit) != 0

    def total(condition: Column, column: str = "rows") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")

    per_edge = crossed.groupBy("part", "state", "filter", "paths").agg(
        total(present & ~fails).alias("kept"), total(present & fails).alias("removed"),
        total(~present & fails).alias("redundant"), total(F.col("failed") == bit).alias("unique_fails"),
        *[total(present & fails, column).alias(name) for column, name in counted.items()])
    per_edge = stage(per_edge, "filter-edges")
    shapley = per_edge.groupBy("part", "filter").agg(F.sum(F.col("paths") * F.col("removed")).alias("shapley"))
    steps = spark.createDataFrame(order_steps(filters), "filter_order string, step int, state int, filter int")
    return (per_edge.join(F.broadcast(steps), ["state", "filter"]).join(shapley, ["part", "filter"])
                    .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *counted.values(), "shapley"))


def document_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five text filters per source, with the good and the toxic documents they lose.

    The fifth filter, E, fails a text that a document with a smaller doc_id has too,
    anywhere in the table. Null texts are empty and null sources ''. A row without doc_id
    fails no E, and has no labels. Repeated rows count each time; of repeated labels the
    highest holds, and a document without any is neither good nor toxic. An empty table
    gives no rows. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    failed = sum((F.when(rule, 2**i).otherwise(0) for i, rule in enumerate(text_rules(text).values())), F.lit(0))
    rows = stage(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                             failed.alias("failed")), "filter-failures")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    again = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    marked = (rows.join(stage(first.select("digest", "first_id"), "repeated-texts"), "digest", "left").join(marks, "doc_id", "left")
                  .select("part", (F.col("failed") + F.when(again, 16).otherwise(0)).alias("failed"),
                          *[F.coalesce(c, F.lit(0)).alias(c) for c in ("quality", "toxic")]))
    return audit(marked, "ABCDE", {"quality": "good_lost", "toxic": "toxic_lost"})
