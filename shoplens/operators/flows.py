"""Sessions that follow a whole page flow in order.

A session may be far longer than one task should read in order. Its rows are
cut into slices, and each slice is summed up on its own: for every number of
steps done before it, how many are done after it. Such summaries are short and
are then followed through the session one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one slice holds at most.
SLICE_ROWS = 4096


def _follow(flow: tuple[int, ...], rows: Column, done: Column) -> Column:
    """Steps done after ``rows``, and the time at which the flow was complete."""
    pages = F.array(*(F.lit(page).cast("bigint") for page in flow))
    # How often a page follows itself in the flow from each step on.
    streaks = [next((k for k in range(len(flow) - i) if flow[i + k] != flow[i]), len(flow) - i) for i in range(len(flow))]
    streaks = F.array(*(F.lit(streak).cast("bigint") for streak in streaks))

    def step(state: Column, row: Column) -> Column:
        hit = F.get(pages, state["done"]) == row["page_id"]
        after = state["done"] + F.when(hit, F.least(row["times"], F.get(streaks, state["done"]))).otherwise(F.lit(0)).cast("int")
        ended = F.when(hit & (after == len(flow)), row["action_time"]).otherwise(state["ended"])
        return F.struct(after.alias("done"), ended.alias("ended"))

    start = F.struct(done.cast("int").alias("done"), F.lit(None).cast("timestamp").alias("ended"))
    return F.aggregate(rows, start, step)


def page_flow_sessions(
    actions: DataFrame, flow: tuple[int, ...], partitions: int | None = None, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Sessions with rows on all pages of ``flow``, each after the one before.

    Rows are ordered by time, then page; other pages may lie between, and one
    row serves one step. ``start_time`` is the first row on the flow's first
    page, ``end_time`` the earliest time at which the flow is complete.
    """
    order = ["session_id", "action_time", "page_id"]
    n = partitions or int(actions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    on_flow = actions.where(F.col("page_id").isin(*set(flow)) & F.col("action_time").isNotNull() & F.col("session_id").isNotNull())
    views = on_flow.groupBy(*order).agg(F.count("*").alias("times"))
    ranged = views.repartitionByRange(n, *order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()  # grows with the order, over all partitions
    slices = (
        ranged.withColumn("slice", F.floor(place / slice_rows))
        .groupBy("session_id", "slice")
        .agg(
            F.min(F.when(F.col("page_id") == flow[0], F.col("action_time"))).alias("start_time"),
            F.sort_array(F.collect_list(F.struct("action_time", "page_id", "times"))).alias("rows"),
        )
    )
    befores = F.sequence(F.lit(0), F.lit(len(flow) - 1))
    summaries = slices.select(
        "session_id", "slice", "start_time", F.transform(befores, lambda done: _follow(flow, F.col("rows"), done)).alias("after")
    )

    def follow(state: Column, summary: Column) -> Column:
        return F.when(state["done"] < len(flow), F.get(summary["after"], state["done"])).otherwise(state)

    start = F.struct(F.lit(0).alias("done"), F.lit(None).cast("timestamp").alias("ended"))
    ended = F.aggregate(F.sort_array(F.collect_list(F.struct("slice", "after"))), start, follow)["ended"]
    return (
        summaries.groupBy("session_id")
        .agg(F.min("start_time").alias("start_time"), ended.alias("end_time"))
        .where("end_time is not null")
        .withColumn("flow_seconds", F.unix_timestamp("end_time") - F.unix_timestamp("start_time"))
    )
