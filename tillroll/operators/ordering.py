"""Positions in a global order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, each task numbers its
own rows, and per-partition offsets come from a running sum over a table with
one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import cut_lineage


def global_positions(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """``df`` with a 1-based position column in the given total order.

    The order should be total (end with a unique key) for the positions to be
    deterministic.  The sorted rows are stored with their partition and place in
    it, so that counting and numbering agree.
    """
    ordered = cut_lineage(df.orderBy(*order)
                          .withColumn("_part", F.spark_partition_id())
                          .withColumn("_mono", F.monotonically_increasing_id()))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    # One row per partition, whatever the input.
    numbered = ordered.join(F.broadcast(offsets), "_part")
    position = F.col("_before") + (F.col("_mono") - F.col("_first")) + 1
    return numbered.withColumn(name, position.cast("bigint")).drop("_part", "_mono", "_first", "_before")


# Rows per block when numbering by an integer position; each block is
# numbered by one window partition.
POSITION_BLOCK = 100_000


def dense_positions(df: DataFrame, group: list[str], position: str, name: str = "pos",
                    block: int = POSITION_BLOCK) -> DataFrame:
    """1-based rank of each row within its group by an integer position column.

    Positions are cut into blocks of ``block`` consecutive values.  Rows are
    counted per (group, block); a running sum over those counts (a window over
    one row per block) gives each block's offset, and a window over the rows
    of one block gives the rest.  Every window partition is bounded by the
    block size or the number of blocks, however large a group is, and nothing
    is materialised.  Positions must be unique within a group.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(position) / block))
    counts = blocked.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_blk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    within = F.row_number().over(Window.partitionBy(*group, "_blk").orderBy(position))
    return (blocked.join(offsets, [*group, "_blk"])
            .withColumn(name, (F.col("_off") + within).cast("bigint"))
            .drop("_blk", "_off"))
