"""Gap-free row numbering without funnelling the data through one task.

``Window.orderBy`` with no partition key plans a single-partition exchange: the whole
table ends up in one task. These operators number rows in parallel instead:

1. range-partition on the ordering key (Spark samples the key, so a key value that
   holds a third of the rows is still spread when the ordering key is unique),
   sort within each partition and record each row's position in its partition;
2. freeze that with a reliable checkpoint so both later passes see the same rows;
3. count rows per partition (one small row per partition, and per group when
   numbering within groups), turn the counts into starting offsets;
4. broadcast the offsets (their size is bounded by partitions x groups) and add them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import materialize

_PID = "_nb_pid"
_LOCAL = "_nb_local"

# Offsets tables larger than this are joined by shuffle instead of broadcast.
MAX_BROADCAST_OFFSETS = 2_000_000


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dense_index(df: DataFrame, order: Sequence[str | Column], name: str = "index",
                group_by: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of each row in ``order`` (within ``group_by``).

    The ordering must be total (unique) for the numbering to be deterministic. The
    result is the same under any input partitioning; ``group_by`` is meant for a
    small number of groups (cluster labels), each of which may be arbitrarily large.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_by)
    order_cols = _as_cols(group_cols) + _as_cols(order)
    ranged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn(_PID, F.spark_partition_id())
                .withColumn(_LOCAL, F.monotonically_increasing_id()
                            - F.shiftleft(F.col(_PID).cast("long"), 33)))
    ranged = materialize(ranged)

    stats = (ranged.groupBy(_PID, *group_cols)
                   .agg(F.count(F.lit(1)).alias("_nb_n"), F.min(_LOCAL).alias("_nb_first")))
    w = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0)))
    w = w.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (stats.withColumn("_nb_off", F.coalesce(F.sum("_nb_n").over(w), F.lit(0)))
                    .select(_PID, *group_cols, "_nb_off", "_nb_first"))
    if offsets.count() <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    out = ranged.join(offsets, [_PID, *group_cols])
    return (out.withColumn(name, F.col("_nb_off") + F.col(_LOCAL) - F.col("_nb_first"))
               .drop(_PID, _LOCAL, "_nb_off", "_nb_first"))


def number_in_file_order(lines: DataFrame, name: str = "position") -> DataFrame:
    """Number the rows of a text scan 0..N-1 in file order: files by name, then line order.

    A DataFrame file scan does not take its splits in file order, so positions come
    from the scan's hidden ``_metadata`` columns: every split is identified by its
    file and starting byte; rows are counted per split, splits are ordered by (file
    name, start) and a running sum gives each split's first position.
    """
    scan = (lines.select("*", F.col("_metadata.file_path").alias("_nf_file"),
                         F.col("_metadata.file_block_start").alias("_nf_start"))
                 .withColumn(_LOCAL, F.monotonically_increasing_id()))
    scan = materialize(scan)
    splits = (scan.groupBy("_nf_file", "_nf_start")
                  .agg(F.count(F.lit(1)).alias("_nf_n"), F.min(_LOCAL).alias("_nf_first")))
    w = (Window.partitionBy(F.lit(0)).orderBy("_nf_file", "_nf_start")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.withColumn("_nf_off", F.coalesce(F.sum("_nf_n").over(w), F.lit(0)))
    if offsets.count() <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    out = scan.join(offsets, ["_nf_file", "_nf_start"])
    return (out.withColumn(name, F.col("_nf_off") + F.col(_LOCAL) - F.col("_nf_first"))
               .drop("_nf_file", "_nf_start", _LOCAL, "_nf_n", "_nf_first", "_nf_off"))
