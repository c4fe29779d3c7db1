"""Queries over actions and sessions: scans, cleaning, roll-ups, profiles,
filters and session statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens import params as P
from shoplens.operators import filters, sessions, stats
from shoplens.operators.cleaning import normalize_action_times as _normalize_times
from shoplens.operators.cleaning import normalize_actions as _normalize
from shoplens.plans.base import clean_actions, kept_sessions, profiles, task_or_default
from shoplens.operators.joins import split_semi_join
from shoplens.runtime import checkpoint_root, use_utc
from shoplens.sources import tables


def scan_actions_by_date(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Raw actions with a partition date inside the task's range."""
    t = task_or_default(task)
    return tables.scan_actions_by_date(spark, data_dir, t.start_date, t.end_date)


def scan_relative_day(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = P.DEFAULT_AS_OF, days_back: int = P.DEFAULT_DAYS_BACK
) -> DataFrame:
    """Raw actions of the day ``days_back`` before ``as_of`` (None = today)."""
    return tables.scan_relative_day(spark, data_dir, as_of, days_back)


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored user row bound to the user schema, repeats and conflicting versions kept."""
    return tables.scan_users(spark, data_dir)


def normalize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole action log, cleaned."""
    use_utc(spark)
    return _normalize(tables.read_actions(spark, data_dir))


def normalize_action_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw action time beside its zero-padded rewrite (NULL when invalid)."""
    use_utc(spark)
    return _normalize_times(tables.read_actions(spark, data_dir))


def session_aggregates(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Per session of the range: user, first and last time, visit length and step count."""
    return sessions.session_aggregates(clean_actions(spark, data_dir, task_or_default(task)))


def session_keywords(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Per session of the range: its distinct search keywords, sorted by code point."""
    return sessions.session_keywords(clean_actions(spark, data_dir, task_or_default(task)))


def session_clicked_categories(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Per session of the range: its distinct clicked category ids, ascending."""
    return sessions.session_clicked_categories(clean_actions(spark, data_dir, task_or_default(task)))


def session_profiles(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Sessions of the range with their user's age, profession, sex and city;
    sessions of unknown or ambiguous users dropped."""
    return profiles(spark, data_dir, task_or_default(task))


def add_date_hour(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Each session of the range with the ``yyyy-MM-dd_HH`` hour in which it starts."""
    return sessions.add_date_hour(
        sessions.session_aggregates(clean_actions(spark, data_dir, task_or_default(task)))
    )


def _filtered(spark, data_dir, predicate, columns, task=None) -> DataFrame:
    kept = filters.keep(profiles(spark, data_dir, task_or_default(task)), predicate)
    return kept.select(*columns)


def filter_age_range(
    spark: SparkSession, data_dir: str, start_age: int | None = 20, end_age: int | None = 50
) -> DataFrame:
    """Profiles whose user's age lies in the inclusive range (off unless both bounds are given)."""
    return _filtered(spark, data_dir, filters.age_in_range(start_age, end_age), ["session_id", "age"])


def filter_professionals(
    spark: SparkSession, data_dir: str, professionals: str = "engineer,teacher,教师"
) -> DataFrame:
    """Profiles whose user's profession equals one of the comma-separated items."""
    items = professionals.split(",") if professionals else None
    return _filtered(spark, data_dir, filters.value_in("professional", items), ["session_id", "professional"])


def filter_cities(spark: SparkSession, data_dir: str, cities: str = "Bobo,Bolo") -> DataFrame:
    """Profiles whose user's home city equals one of the comma-separated items."""
    items = cities.split(",") if cities else None
    return _filtered(spark, data_dir, filters.value_in("city", items), ["session_id", "city"])


def filter_sex(spark: SparkSession, data_dir: str, sex: str = "female") -> DataFrame:
    """Profiles whose user's sex equals the value exactly."""
    return _filtered(spark, data_dir, filters.value_equals("sex", sex), ["session_id", "sex"])


def filter_keywords(spark: SparkSession, data_dir: str, keywords: str = "laptop,蓝牙耳机") -> DataFrame:
    """Profiles that searched any of the comma-separated keywords exactly."""
    items = keywords.split(",") if keywords else None
    return _filtered(spark, data_dir, filters.overlaps("search_keywords", items), ["session_id", "search_keywords"])


def filter_clicked_categories(spark: SparkSession, data_dir: str, category_ids: str = "17,23") -> DataFrame:
    """Profiles that clicked any of the listed categories (orders and payments do not count)."""
    ids = [int(i) for i in category_ids.split(",")] if category_ids else None
    return _filtered(
        spark, data_dir, filters.clicked_any(ids), ["session_id", "click_category_ids"]
    )


def filter_sessions_by_task(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Profiles passing every active filter of the task (JSON or TaskParams)."""
    return kept_sessions(spark, data_dir, task_or_default(task))


def actions_of_filtered_sessions(
    spark: SparkSession, data_dir: str, task=None, rows_per_task: int = 2_000_000
) -> DataFrame:
    """Every clean action in range of a kept session.

    A semi-join on the session id; sessions with more than ``rows_per_task``
    actions (their step length says how many) are split across tasks.
    """
    t = task_or_default(task)
    actions = clean_actions(spark, data_dir, t)
    kept = kept_sessions(spark, data_dir, t, actions).select("session_id", "step_length")
    checkpoint_root(spark)
    return split_semi_join(actions, kept, "session_id", "step_length", rows_per_task)


def session_count(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """The number of sessions the task keeps (one row, 0 when none)."""
    return stats.session_count(kept_sessions(spark, data_dir, task_or_default(task)))


def visit_length_histogram(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Kept sessions per non-empty visit-length bucket."""
    return stats.visit_length_histogram(kept_sessions(spark, data_dir, task_or_default(task)))


def step_length_histogram(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Kept sessions per non-empty step-length bucket."""
    return stats.step_length_histogram(kept_sessions(spark, data_dir, task_or_default(task)))


def session_length_report(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """The kept-session total and both length distributions in one table."""
    return stats.session_length_report(kept_sessions(spark, data_dir, task_or_default(task)))


def visit_length_quantiles_approx(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the kept sessions' visit lengths."""
    return stats.visit_length_quantiles(kept_sessions(spark, data_dir, task_or_default(task)))

