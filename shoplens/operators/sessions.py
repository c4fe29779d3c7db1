"""Session roll-ups. A session is every action sharing one ``session_id``.

All session attributes come from one aggregation: a single shuffle on
``session_id``, with partial aggregation before it, so a crawler session that
holds a large share of all rows is combined on the map side and reaches its
reducer as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import date_hour, whole_seconds_between
from shoplens.schemas import SESSION_COLUMNS


def session_rollup(actions: DataFrame) -> DataFrame:
    """Per session: user, first and last time, visit and step length, and the
    sorted distinct search keywords and clicked categories.

    ``actions`` are clean actions. The user is the smallest non-null user id;
    times ignore NULLs; the step length counts every row.
    """
    rolled = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("step_length"),
        F.array_sort(F.collect_set("search_keyword")).alias("search_keywords"),
        F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
    )
    return rolled.select(
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        whole_seconds_between(F.col("start_time"), F.col("end_time")).alias("visit_length"),
        "step_length",
        "search_keywords",
        "click_category_ids",
    )


def extend_rollup(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """The sessions of roll-up ``later`` with what ``earlier`` holds of them.

    Both have one row per session and together count every action once.
    """
    new, old = later.alias("new"), earlier.alias("old")

    def both(function, name: str):
        return function(f"new.{name}", f"old.{name}").alias(name)

    def merged(name: str):
        lists = F.array_union(f"new.{name}", F.coalesce(f"old.{name}", f"new.{name}"))
        return F.array_sort(lists).alias(name)

    return (
        new.join(old, F.col("new.session_id") == F.col("old.session_id"), "left")
        .select(
            "new.session_id",
            both(F.least, "user_id"),
            both(F.least, "start_time"),
            both(F.greatest, "end_time"),
            (F.col("new.step_length") + F.coalesce("old.step_length", F.lit(0))).alias("step_length"),
            merged("search_keywords"),
            merged("click_category_ids"),
        )
        .withColumn("visit_length", whole_seconds_between(F.col("start_time"), F.col("end_time")))
        .select(*later.columns)
    )


def session_aggregates(actions: DataFrame) -> DataFrame:
    """User, first and last time, visit length and step count per session."""
    rolled = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("step_length"),
    )
    return rolled.select(
        *SESSION_COLUMNS[:4],
        whole_seconds_between(F.col("start_time"), F.col("end_time")).alias("visit_length"),
        "step_length",
    )


def session_keywords(actions: DataFrame) -> DataFrame:
    """Distinct search keywords per session, sorted by code point."""
    return actions.groupBy("session_id").agg(
        F.array_sort(F.collect_set("search_keyword")).alias("search_keywords")
    )


def session_clicked_categories(actions: DataFrame) -> DataFrame:
    """Distinct clicked category ids per session, ascending."""
    return actions.groupBy("session_id").agg(
        F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids")
    )


def session_profiles(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions joined to their user's age, profession, sex and city.

    ``users`` must hold one row per user id (see ``dimensions.single_version_rows``).
    Sessions of unknown users or without a user are dropped by the inner join.
    """
    user_cols = users.select("user_id", "age", "professional", "sex", "city")
    return sessions.join(user_cols, "user_id", "inner").select(
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        "visit_length",
        "step_length",
        "search_keywords",
        "click_category_ids",
        "age",
        "professional",
        "sex",
        "city",
    )


def add_date_hour(sessions: DataFrame) -> DataFrame:
    """Each session's ``yyyy-MM-dd_HH`` start stratum (NULL without a start)."""
    return sessions.select("session_id", date_hour(F.col("start_time")).alias("date_hour"))
