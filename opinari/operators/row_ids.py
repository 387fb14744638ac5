"""Gap-free row numbering without funnelling rows through one partition.

A global ``row_number()`` moves every row into a single task. Instead rows are
numbered inside their own partition or input split, and a small table with one
row per partition or split supplies running offsets. That table is bounded by the
number of input splits (counted before it is broadcast) or by the number of
shuffle partitions, so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinari.sources.csv import FILE_COL, SPLIT_COL

# Above this many splits the offset table is joined with a shuffle instead of broadcast.
MAX_BROADCAST_SPLITS = 2_000_000


def _offsets(parts: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    before = Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))


def assign_file_order_ids(df: DataFrame, id_col: str = "id", file_col: str = FILE_COL,
                          split_col: str = SPLIT_COL) -> DataFrame:
    """Number rows ``0..n-1`` in file-path order, then in order within each file.

    Each input split is read front to back by one task, so a row's position in its
    split is its ``monotonically_increasing_id`` minus the smallest one of the split.
    Running totals of split sizes, in (path, split start) order, give the offsets.
    The scan runs twice (sizes, then rows); both passes see the same splits. The
    offsets table (one row per split) is cached and counted, and broadcast only
    when that count is within :data:`MAX_BROADCAST_SPLITS`.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    parts = (tagged.groupBy(file_col, split_col)
             .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    offsets = (_offsets(parts, [file_col, split_col]).select(file_col, split_col, "_first", "_offset")
               .persist(StorageLevel.MEMORY_AND_DISK))
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    out = tagged.join(offsets, [file_col, split_col])
    return (out.withColumn(id_col, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long"))
               .drop("_mid", "_first", "_offset"))


def assign_sorted_positions(df: DataFrame, order: Sequence[Column | str], pos_col: str = "position",
                            checkpoint: bool = True) -> DataFrame:
    """Add the 0-based rank of each row in a total order (ties must not exist).

    The sort is a range-partitioned shuffle, so it scales. The sorted rows are
    checkpointed (to ``spark.checkpoint.dir``) so the per-partition counts and the
    rows that receive the offsets come from one fixed result, even after a lost
    executor.
    """
    ordered = df.orderBy(*order)
    tagged = ordered.withColumns({"_pid": F.spark_partition_id(),
                                  "_mid": F.monotonically_increasing_id()})
    if checkpoint:
        tagged = tagged.checkpoint(eager=True)
    parts = tagged.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    # One row per partition of the sort: bounded by spark.sql.shuffle.partitions.
    offsets = F.broadcast(_offsets(parts, ["_pid"]).select("_pid", "_first", "_offset"))
    out = tagged.join(offsets, "_pid")
    return (out.withColumn(pos_col, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long"))
               .drop("_pid", "_mid", "_first", "_offset"))
