"""Category and product queries over the sessions a task keeps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import categories as cat
from shoplens.operators import products as prod
from shoplens.operators.ranking import global_rank
from shoplens.operators.records import encode_category_counts
from shoplens.plans.base import clean_actions, kept_sessions, task_or_default
from shoplens.runtime import use_utc
from shoplens.sources import tables


def explode_category_events(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """One row per click, order item and payment item of every session."""
    return cat.explode_category_events(clean_actions(spark, data_dir, task_or_default(task)))


def kept_category_counts(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Click, order and pay counts per category over every action of the
    sessions the task keeps.

    Events are pre-aggregated per (session, category) before they meet the
    kept-session ids, so a hot session reaches the join as a handful of rows.
    """
    t = task_or_default(task)
    actions = clean_actions(spark, data_dir, t)
    kept = kept_sessions(spark, data_dir, t, actions).select("session_id")
    per_session = cat.per_session_counts(cat.explode_category_events(actions))
    return cat.counts_of_sessions(per_session, kept)


def category_full_counts(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Every category of the kept sessions with its click, order and pay counts (0 where a kind is absent)."""
    return kept_category_counts(spark, data_dir, task)


def distinct_categories(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """The categories the kept sessions clicked, ordered or paid for."""
    return cat.distinct_ids(kept_category_counts(spark, data_dir, task))


def category_click_counts(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Clicks per category over the actions of the kept sessions."""
    return cat.kind_count(kept_category_counts(spark, data_dir, task), "click_count")


def category_order_counts(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Order-list entries per category over the actions of the kept sessions."""
    return cat.kind_count(kept_category_counts(spark, data_dir, task), "order_count")


def category_pay_counts(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Payment-list entries per category over the actions of the kept sessions."""
    return cat.kind_count(kept_category_counts(spark, data_dir, task), "pay_count")


def rank_categories(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Every kept category with its popularity rank 1, 2, ..."""
    ranked = global_rank(kept_category_counts(spark, data_dir, task), cat.popularity_order())
    return ranked.select("rank", "category_id", *cat.COUNT_COLUMNS)


def top_ten_categories(spark: SparkSession, data_dir: str, task=None, n: int = 10) -> DataFrame:
    """The flagship: the ten most popular categories of the kept sessions."""
    return cat.top_categories(kept_category_counts(spark, data_dir, task), n)


def new_task_id() -> str:
    """A fresh run id."""
    return uuid.uuid4().hex


def tag_with_task_id(spark: SparkSession, data_dir: str, task=None, task_id: str | None = None) -> DataFrame:
    """The top ten in their stored shape, every row stamped with one run id."""
    run_id = task_id or new_task_id()
    top = top_ten_categories(spark, data_dir, task)
    return top.select(F.lit(run_id).alias("task_id"), "category_id", *cat.COUNT_COLUMNS)


def product_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored product row's id with its JSON status (NULL unless an integer)."""
    return prod.product_status(tables.read_products(spark, data_dir))


def product_full_counts(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Click, order and pay counts per product over all sessions in range."""
    use_utc(spark)
    t = task_or_default(task)
    actions = clean_actions(spark, data_dir, t)
    loaded = prod.loadable_products(tables.read_products(spark, data_dir))
    return prod.product_full_counts(actions, loaded).select(
        "product_id", "click_count", "order_count", "pay_count", "product_name", "product_status"
    )


def category_count_records(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """The kept-session category counts exported as
    ``categoryid=..|clickCount=..|orderCount=..|payCount=..`` records."""
    return encode_category_counts(kept_category_counts(spark, data_dir, task))


def category_top_sessions(spark: SparkSession, data_dir: str, task=None, n: int = 10) -> DataFrame:
    """For each of the ten most popular categories of the kept sessions, the
    ten kept sessions that clicked it most."""
    t = task_or_default(task)
    actions = clean_actions(spark, data_dir, t)
    kept = kept_sessions(spark, data_dir, t, actions).select("session_id")
    per_session = cat.of_sessions(cat.per_session_counts(cat.explode_category_events(actions)), kept)
    top = cat.top_categories(
        per_session.groupBy("category_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in cat.COUNT_COLUMNS]), 10
    )
    return cat.top_sessions_per_category(per_session, top, n)
