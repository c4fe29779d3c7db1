"""Queries on keywords, returning users, cities and the way to a purchase.

All take a task for its date range only; no user filter applies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets, spelling, trends
from shoplens.operators.products import loadable_products
from shoplens.operators.quality_report import action_quality
from shoplens.plans.base import clean_actions, task_or_default
from shoplens.runtime import use_utc
from shoplens.sources import tables


def daily_top_keywords(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """The ten search keywords that most users searched for on each day."""
    return trends.top_keywords_per_day(clean_actions(spark, data_dir, task_or_default(task)))


def user_retention_job(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """How many of the users first active on a day were active on later days."""
    return trends.retention(clean_actions(spark, data_dir, task_or_default(task)))


def city_top_products_job(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """The three most clicked products of every request city."""
    loaded = loadable_products(tables.read_products(spark, data_dir))
    return trends.top_products_per_city(clean_actions(spark, data_dir, task_or_default(task)), loaded)


def category_funnel_job(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Sessions that clicked, then ordered, then paid for each category."""
    return trends.category_funnel(clean_actions(spark, data_dir, task_or_default(task)))


def products_bought_together(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Pairs of products in one payment, and how much more often than by chance."""
    return baskets.bought_together(clean_actions(spark, data_dir, task_or_default(task)))


def active_users_job(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Users active on each day, and in the 7 and 30 days that end with it."""
    t = task_or_default(task)
    actions = clean_actions(spark, data_dir, t.with_dates(t.start_date - dt.timedelta(days=29), t.end_date))
    return trends.active_users(actions, t.start_date, t.end_date)


def misspelt_keywords(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Keywords that are probably misspellings of a far more popular one."""
    return spelling.misspellings(spelling.keyword_users(clean_actions(spark, data_dir, task_or_default(task))))


def action_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored action rows of each load date are repeated, incomplete,
    misdated or refer to unknown users or products."""
    use_utc(spark)
    users, products = tables.scan_users(spark, data_dir), tables.read_products(spark, data_dir)
    return action_quality(tables.read_actions(spark, data_dir), users, products)
