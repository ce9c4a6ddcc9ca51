"""Small reusable grouping, ranking and join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A side with at most this many rows may be broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The row count is one cheap job over a side that is expected to be small
    (a vocabulary, a centroid table); a side over the bound is left to the planner,
    which then shuffles both sides.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def rating_order(rating: str = "rating", key: str = "index") -> list[Column]:
    """Best rated first, unrated last, ties by key ascending."""
    return [F.col(rating).desc_nulls_last(), F.col(key).asc()]


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 0..k-1 in ``rank``.

    Spark plans ``row_number() <= k`` as a group limit that is applied before the
    shuffle too, so a large group sends at most k rows per map task. The filter must
    compare the row number itself: a filter on an expression of it (such as the
    0-based rank) is not recognised as a group limit.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("_topk_rn", F.row_number().over(w))
              .where(F.col("_topk_rn") <= k)
              .withColumn(rank, (F.col("_topk_rn") - 1).cast("int"))
              .drop("_topk_rn"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` over the whole input, ranked 0..k-1.

    ``orderBy().limit()`` plans a take-ordered: each task keeps its own k best and only
    those reach the final task.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return best.withColumn(rank, (F.row_number().over(w) - 1).cast("int"))


def page(df: DataFrame, order: Sequence[Column], offset: int, size: int) -> DataFrame:
    """Rows at 0-based positions offset..offset+size-1 of ``order``."""
    return df.orderBy(*order).offset(offset).limit(size)


def latest_by(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
              order: Sequence[str], valid: Column | None = None) -> DataFrame:
    """Per key, the values of the latest row by ``order`` among rows where ``valid``.

    Implemented as ``max_by`` over a struct of the ordering columns, a partial
    aggregation: exact repeats of a row change nothing and a hot key is reduced on
    the map side before the shuffle.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    if valid is not None:
        ordering = F.when(valid, ordering)
    return df.groupBy(*keys).agg(*[F.max_by(F.col(c), ordering).alias(c) for c in value_cols])
