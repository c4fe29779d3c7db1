"""What users search for, come back for and buy, from clean actions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _top_per(df: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each ``key`` with their ``rank``.

    Spark cuts each task's rows to ``n`` per key before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def top_keywords_per_day(actions: DataFrame, n: int = 10) -> DataFrame:
    """Each date's ``n`` keywords that most users searched for.

    Ties go to the keyword with more searches, then to the smaller one.
    Searches are first summed per user, so a busy user costs one row for each
    date and keyword.
    """
    per_user = (
        actions.where("search_keyword is not null and date is not null")
        .groupBy("date", "search_keyword", "user_id")
        .agg(F.count("*").alias("searches"))
    )
    keywords = per_user.groupBy("date", "search_keyword").agg(
        F.count("user_id").alias("user_count"), F.sum("searches").alias("search_count")
    )
    order = [F.desc("user_count"), F.desc("search_count"), F.asc("search_keyword")]
    return _top_per(keywords, "date", order, n).select("date", "rank", "search_keyword", "user_count", "search_count")


def retention(actions: DataFrame) -> DataFrame:
    """Active users per day of first activity and days passed since then.

    A user's dates are gathered in one row; the date range bounds their number.
    """
    users = (
        actions.where("user_id is not null and date is not null")
        .groupBy("user_id")
        .agg(F.min("date").alias("cohort_date"), F.collect_set("date").alias("dates"))
    )
    active = (
        users.select("cohort_date", F.explode("dates").alias("date"))
        .groupBy("cohort_date", F.date_diff("date", "cohort_date").alias("day_number"))
        .agg(F.count("*").alias("active_users"))
    )
    # Every user of a cohort is active on its first day.
    whole = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return active.withColumn("retention", F.col("active_users") / whole)


def top_products_per_city(actions: DataFrame, loaded_products: DataFrame, n: int = 3) -> DataFrame:
    """Each request city's ``n`` most clicked products (ties: smaller id), with
    name and status where the product is loaded."""
    clicks = (
        actions.where("city_id is not null and click_product_id is not null")
        .groupBy("city_id", F.col("click_product_id").alias("product_id"))
        .agg(F.count("*").alias("click_count"))
    )
    top = _top_per(clicks, "city_id", [F.desc("click_count"), F.asc("product_id")], n)
    return top.join(loaded_products, "product_id", "left").select(
        "city_id", "rank", "product_id", "click_count", "product_name", "product_status"
    )


def category_funnel(actions: DataFrame) -> DataFrame:
    """Sessions per category that clicked it, then ordered it, then paid for it.

    Equal times count as in order. Clicks, order times and payments are reduced
    per session and category before they meet, so a session with very many
    actions brings few rows.
    """
    timed = actions.where("action_time is not null")
    key = ["session_id", "category_id"]

    def events(ids: Column) -> DataFrame:
        return timed.select("session_id", ids.alias("category_id"), "action_time").where("category_id is not null")

    clicked = events(F.col("click_category_id")).groupBy(*key).agg(F.min("action_time").alias("clicked"))
    orders = events(F.explode("order_category_ids")).distinct()
    last_paid = events(F.explode("pay_category_ids")).groupBy(*key).agg(F.max("action_time").alias("paid"))
    ordered = (
        orders.join(clicked, key)
        .where("action_time >= clicked")
        .groupBy(*key)
        .agg(F.min("action_time").alias("ordered"))
    )
    steps = clicked.join(ordered, key, "left").join(last_paid, key, "left")
    counts = steps.groupBy("category_id").agg(
        F.count("*").alias("clicked_sessions"),
        F.count("ordered").alias("ordered_sessions"),
        F.count_if(F.col("paid") >= F.col("ordered")).alias("paid_sessions"),
    )
    return counts.select(
        "*",
        (F.col("ordered_sessions") / F.col("clicked_sessions")).alias("order_rate"),
        F.try_divide("paid_sessions", "ordered_sessions").alias("pay_rate"),
    )


def active_users(actions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct users per day, and over the 7 and 30 days that end with it.

    ``actions`` should reach back 29 days before ``start``. A user active on a
    day counts from then on until the period has passed or the user's next
    active day takes over, so every period is a running sum of users that join
    and leave.
    """
    days = actions.where("user_id is not null and date is not null").select("user_id", "date").distinct()
    upcoming = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    periods = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}
    changes = days.withColumn("next", upcoming).select(
        F.explode(
            F.array(
                F.struct("date", *(F.lit(1).alias(name) for name in periods)),
                *(
                    F.struct(
                        F.least("next", F.date_add("date", length)).alias("date"),
                        *(F.lit(-1 if other == name else 0).alias(other) for other in periods),
                    )
                    for name, length in periods.items()
                ),
            )
        ).alias("change")
    )
    calendar = days.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start - dt.timedelta(days=30)), F.lit(end))).alias("date")
    )
    daily = changes.groupBy("change.date").agg(*(F.sum(f"change.{name}").alias(name) for name in periods))
    so_far = Window.orderBy("date")  # one row for each day
    counts = calendar.join(daily, "date", "left").select(
        "date", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in periods)
    )
    share = F.try_divide(F.col("daily_users").cast("double"), F.col("monthly_users").cast("double"))
    return counts.where(F.col("date") >= F.lit(start)).withColumn("stickiness", share)
