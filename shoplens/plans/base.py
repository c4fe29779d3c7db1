"""Building blocks shared by the queries: clean actions, users, profiles and
the sessions a task keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import filters
from shoplens.operators.cleaning import normalize_actions
from shoplens.operators.dimensions import single_version_rows
from shoplens.operators.sessions import session_profiles, session_rollup
from shoplens.params import TaskParams, default_task
from shoplens.runtime import use_utc
from shoplens.sources import tables


def task_or_default(params: TaskParams | str | None) -> TaskParams:
    """A task from JSON text or ``TaskParams``; None gives the standard task."""
    if params is None:
        return default_task()
    if isinstance(params, str):
        return TaskParams.from_json(params)
    return params


def clean_actions(spark: SparkSession, data_dir: str, params: TaskParams) -> DataFrame:
    """Clean actions filed under a date of the task's range."""
    use_utc(spark)
    raw = tables.scan_actions_by_date(spark, data_dir, params.start_date, params.end_date)
    return normalize_actions(raw)


def loaded_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with exactly one distinct row."""
    return single_version_rows(tables.scan_users(spark, data_dir), "user_id")


def profiles(spark: SparkSession, data_dir: str, params: TaskParams, actions: DataFrame | None = None) -> DataFrame:
    """Session profiles of the task's date range (no filter applied)."""
    actions = clean_actions(spark, data_dir, params) if actions is None else actions
    return session_profiles(session_rollup(actions), loaded_users(spark, data_dir))


def kept_sessions(spark: SparkSession, data_dir: str, params: TaskParams, actions: DataFrame | None = None) -> DataFrame:
    """Profiles that pass every active filter of the task."""
    return filters.filter_sessions_by_task(profiles(spark, data_dir, params, actions), params)
