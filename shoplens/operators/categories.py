"""Category events and their counts.

An action yields one ``click`` event for a non-null clicked category and one
``order`` or ``pay`` event per item of its order and payment lists; one action
may give events of all three kinds, and repeats count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLICK, ORDER, PAY = "click", "order", "pay"
COUNT_COLUMNS = ["click_count", "order_count", "pay_count"]


def _tagged(kind: str, ids):
    return F.transform(
        F.coalesce(ids, F.array().cast("array<bigint>")),
        lambda i: F.struct(F.lit(kind).alias("kind"), i.alias("category_id")),
    )


def explode_category_events(
    actions: DataFrame,
    click: str = "click_category_id",
    orders: str = "order_category_ids",
    pays: str = "pay_category_ids",
    id_name: str = "category_id",
) -> DataFrame:
    """One row per event: ``session_id, kind, <id_name>``.

    The three kinds are concatenated into one array per action and inlined,
    a narrow projection with no shuffle.
    """
    clicks = F.when(
        F.col(click).isNotNull(),
        F.array(F.struct(F.lit(CLICK).alias("kind"), F.col(click).alias("category_id"))),
    ).otherwise(F.array().cast("array<struct<kind:string,category_id:bigint>>"))
    events = F.concat(clicks, _tagged(ORDER, F.col(orders)), _tagged(PAY, F.col(pays)))
    return (
        actions.select("session_id", F.inline(events))
        .where(F.col("category_id").isNotNull())
        .withColumnRenamed("category_id", id_name)
    )


def _kind_counts(id_name: str):
    return [
        F.count_if(F.col("kind") == CLICK).alias("click_count"),
        F.count_if(F.col("kind") == ORDER).alias("order_count"),
        F.count_if(F.col("kind") == PAY).alias("pay_count"),
    ]


def full_counts(events: DataFrame, id_name: str = "category_id") -> DataFrame:
    """Click, order and pay counts per id, zero where a kind is absent.

    One aggregation replaces a distinct id list and three outer joins; every
    id with an event of any kind has a row.
    """
    return events.groupBy(id_name).agg(*_kind_counts(id_name))


def per_session_counts(events: DataFrame) -> DataFrame:
    """Event counts per (session, category), combined on the map side.

    Pre-aggregating before the join with the kept sessions collapses a hot
    session's events to one row per category, so the later shuffle on the
    session id carries no skew.
    """
    return events.groupBy("session_id", "category_id").agg(*_kind_counts("category_id"))


def of_sessions(per_session: DataFrame, session_ids: DataFrame) -> DataFrame:
    """The per-session counts of the sessions in ``session_ids`` (unique ids).

    An inner join rather than a semi-join: Catalyst would push a semi-join
    below the per-session aggregation, so raw events of a hot session would
    meet the join in one partition. The inner join keeps the aggregation
    (and its map-side combining) first.
    """
    return per_session.join(session_ids.select("session_id"), "session_id", "inner")


def counts_of_sessions(per_session: DataFrame, session_ids: DataFrame) -> DataFrame:
    """Category counts over the sessions in ``session_ids`` only."""
    kept = of_sessions(per_session, session_ids)
    return kept.groupBy("category_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    )


def kind_count(full: DataFrame, kind_column: str) -> DataFrame:
    """The rows of a full count with at least one event of one kind."""
    return full.where(F.col(kind_column) > 0).select("category_id", kind_column)


def distinct_ids(full: DataFrame, id_name: str = "category_id") -> DataFrame:
    return full.select(id_name)


def popularity_order(id_name: str = "category_id"):
    """Clicks, then orders, then payments, all descending; ties by smaller id."""
    return [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col(id_name).asc(),
    ]


def top_categories(full: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most popular categories with their rank 1..n.

    ``orderBy`` + ``limit`` plans as a distributed top-k
    (``TakeOrderedAndProject``): each task keeps its best ``n`` rows, so only
    ``n`` rows per task travel. The rank is numbered over those ``n`` rows.
    """
    top = full.orderBy(*popularity_order()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*popularity_order())).cast("int").alias("rank"),
        "category_id",
        *COUNT_COLUMNS,
    )


def top_sessions_per_category(per_session: DataFrame, wanted: DataFrame, n: int = 10) -> DataFrame:
    """For each category in ``wanted``, its ``n`` sessions with the most
    clicks on it (ties by session id), numbered 1..n.

    ``per_session`` is ``per_session_counts`` output (one row per session and
    category). The row-number filter has a literal bound, so Spark keeps at
    most ``n`` rows per category in every task before the shuffle
    (``WindowGroupLimit``): a category clicked by a large share of all
    sessions never gathers them in one task.
    """
    clicks = per_session.where(F.col("click_count") > 0).join(
        wanted.select("category_id"), "category_id", "left_semi"
    )
    order = Window.partitionBy("category_id").orderBy(F.col("click_count").desc(), F.col("session_id").asc())
    ranked = clicks.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.lit(int(n))).select(
        "category_id", F.col("rank").cast("int").alias("rank"), "session_id", "click_count"
    )
