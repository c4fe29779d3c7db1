"""Global row numbers without funnelling all rows through one task.

``row_number()`` over a window with no partition moves every row to a single
partition. ``global_rank`` instead range-partitions the rows on the sort key,
numbers them inside each partition and adds the row count of all earlier
partitions. The range-partitioned rows are checkpointed first, so partition
ids and in-partition positions are fixed once and survive recomputation. Only
one small row per partition is combined globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.runtime import checkpoint_root

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def global_rank(
    df: DataFrame, order: list[Column], rank_name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """``df`` with ``rank_name`` = 1, 2, ... in ``order``, which must be total."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = (
        # Without a fixed count, adaptive execution merges small partitions.
        (df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order))
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), _PARTITION_SHIFT)
    # One offset row per partition: its size is bounded by the partition count.
    ranked = ranged.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_name, (F.col("_before") + local + 1).cast("int")).drop(
        "_part", "_row", "_before"
    )
