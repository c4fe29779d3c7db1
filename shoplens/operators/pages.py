"""Page-to-page conversion along a target flow.

Within a session, actions are ordered by time and then page id, and each two
neighbouring actions form a pair (from, to). Finding neighbours with a window
over ``session_id`` would put a whole session in one task, and a crawler
session may hold a large share of all rows. Instead:

1. identical (session, time, page) rows are collapsed with their count ``m``
   (they form ``m - 1`` self pairs), a partial aggregation;
2. the collapsed rows are range-partitioned on (session, time, page), which
   splits a long session across partitions, and checkpointed so the partition
   of every row is fixed;
3. neighbours inside a range partition come from ``lag`` over that partition;
4. a session that continues across a partition edge gives one more pair, from
   the last row of one partition to the first row of the next; these come from
   one first/last row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.runtime import checkpoint_root

_ORDER = ["session_id", "action_time", "page_id"]


def page_pairs(actions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Weighted pairs ``from_page, to_page, pairs`` plus views ``to_page`` with
    ``from_page`` NULL, counted over all sessions of clean ``actions``."""
    spark = actions.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    timed = actions.where(
        F.col("session_id").isNotNull()
        & F.col("action_time").isNotNull()
        & F.col("page_id").isNotNull()
    )
    collapsed = timed.groupBy(*_ORDER).agg(F.count(F.lit(1)).alias("m"))
    ranged = (
        collapsed.repartitionByRange(n, *_ORDER)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    in_part = Window.partitionBy("_part").orderBy(*_ORDER)
    neighbours = ranged.select(
        "session_id",
        "page_id",
        "m",
        F.lag("session_id").over(in_part).alias("_prev_session"),
        F.lag("page_id").over(in_part).alias("_prev_page"),
    )
    steps = neighbours.where(F.col("_prev_session") == F.col("session_id")).select(
        F.col("_prev_page").alias("from_page"), F.col("page_id").alias("to_page"), F.lit(1).cast("bigint").alias("pairs")
    )
    repeats = neighbours.where(F.col("m") > 1).select(
        F.col("page_id").alias("from_page"), F.col("page_id").alias("to_page"), (F.col("m") - 1).alias("pairs")
    )
    views = neighbours.select(
        F.lit(None).cast("bigint").alias("from_page"), F.col("page_id").alias("to_page"), F.col("m").alias("pairs")
    )

    row = F.struct(*[F.col(c) for c in _ORDER])
    edges = ranged.groupBy("_part").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    # One row per range partition: a window over them is bounded by the partition count.
    by_part = Window.orderBy("_part")
    prev_last = F.lag("last").over(by_part)
    crossing = edges.select(prev_last.alias("prev"), F.col("first")).where(
        F.col("prev")["session_id"] == F.col("first")["session_id"]
    )
    across = crossing.select(
        F.col("prev")["page_id"].alias("from_page"),
        F.col("first")["page_id"].alias("to_page"),
        F.lit(1).cast("bigint").alias("pairs"),
    )
    return steps.unionByName(repeats).unionByName(views).unionByName(across)


def page_conversion_rate(actions: DataFrame, flow: tuple[int, ...]) -> DataFrame:
    """``step, pair_count, rate`` for each adjacent pair of pages in ``flow``.

    The rate divides a step's pairs by the previous step's pairs; the first
    step divides by the rows on the flow's first page. NULL when dividing by 0.
    """
    spark = actions.sparkSession
    wanted = {(None, flow[0])} | {(a, b) for a, b in zip(flow, flow[1:])}
    pairs = page_pairs(actions)
    match = None
    for a, b in wanted:
        cond = (F.col("from_page").isNull() if a is None else F.col("from_page") == a) & (
            F.col("to_page") == b
        )
        match = cond if match is None else match | cond
    counted = pairs.where(match).groupBy("from_page", "to_page").agg(
        F.sum("pairs").cast("bigint").alias("pair_count")
    )
    steps = spark.createDataFrame(
        [(0, None, flow[0])] + [(k, a, b) for k, (a, b) in enumerate(zip(flow, flow[1:]), start=1)],
        "k int, from_page bigint, to_page bigint",
    )
    joined = steps.join(
        F.broadcast(counted),
        (steps["to_page"] == counted["to_page"]) & steps["from_page"].eqNullSafe(counted["from_page"]),
        "left",
    ).select(steps["k"], steps["from_page"], steps["to_page"], F.coalesce(counted["pair_count"], F.lit(0)).alias("pair_count"))
    # The steps table has one row per flow step: a window over it is bounded by the flow length.
    divisor = F.lag("pair_count").over(Window.orderBy("k"))
    rated = joined.select(
        "k",
        "from_page",
        "to_page",
        "pair_count",
        F.try_divide(F.col("pair_count").cast("double"), F.nullif(divisor, F.lit(0)).cast("double")).alias("rate"),
    )
    return rated.where(F.col("k") > 0).orderBy("k").select(
        F.concat_ws("_", F.col("from_page").cast("string"), F.col("to_page").cast("string")).alias("step"),
        "pair_count",
        "rate",
    )
