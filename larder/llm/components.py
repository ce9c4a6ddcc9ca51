"""Connected components by alternating large-star and small-star steps.

Each step is an aggregation and a join over the edge table, so no component is ever
gathered in one task, however large. Both sides of every join are written tables,
which lets adaptive execution split the rows of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import stage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    A large star moves the neighbours above the node, a small star those below it and
    the node itself.
    """
    if large:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    around = around.distinct()
    least = stage(around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "least")
    moved = around.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .union(least.where("a > least").select("a", F.col("least").alias("b"))))
    return stage(moved.where("a <> b").distinct(), "stars")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two long columns a and b).

    The component is the smallest node reachable. Self-links and repeated links are
    allowed; edges with a null end are left out.
    """
    linked = stage(edges.where("a is not null and b is not null")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    nodes = linked.select("a").union(linked.select("b")).distinct()
    current, seen = linked.where("a <> b"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = _star(_star(current, large=True), large=False)
    return (nodes.join(current.select("a", F.col("b").alias("component")), "a", "left")
                 .select(F.col("a").alias("node"), F.coalesce("component", "a").alias("component")))
