"""Batch queries over the ad-click message log and the blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import ads
from shoplens.operators.asof import ad_attribution
from shoplens.plans.base import clean_actions, task_or_default
from shoplens.runtime import use_utc
from shoplens.sources import tables
from shoplens.sources.relational import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ads.distinct_messages(tables.read_ad_click_log(spark, data_dir))


def stream_parse_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks of every well-formed message (the log read as a table)."""
    return ads.parse_ad_clicks(_messages(spark, data_dir))


def malformed_ad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be parsed, one per position, unchanged, with the
    reason; with the valid clicks they cover every message once."""
    return ads.malformed_messages(_messages(spark, data_dir))


def jdbc_read_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct non-null blacklisted ids of the stored blacklist table."""
    return ads.blacklisted_ids(tables.read_ad_blacklist(spark, data_dir))


def stream_blacklist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks (the log read as a table) whose user is not on the blacklist."""
    clicks = ads.parse_ad_clicks(_messages(spark, data_dir))
    return ads.drop_blacklisted(clicks, tables.read_ad_blacklist(spark, data_dir))


def ad_user_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks per UTC event date, user and ad; blacklisted users included."""
    return ads.user_daily_clicks(ads.parse_ad_clicks(_messages(spark, data_dir)))


def ad_daily_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per UTC event date and ad.

    Messages stored twice are not removed first: a sketch ignores repeats.
    """
    use_utc(spark)
    return ads.daily_reach_approx(ads.parse_ad_clicks(tables.read_ad_click_log(spark, data_dir)))


def convert_epoch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid click's epoch milliseconds, its UTC second-precision text,
    and that text read back as milliseconds."""
    return ads.epoch_conversions(ads.parse_ad_clicks_with_millis(_messages(spark, data_dir)))


def ad_blacklist_candidates(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Users whose clicks on one ad in one UTC day exceed ``threshold``, with
    whether the stored blacklist already holds them."""
    daily = ads.user_daily_clicks(ads.parse_ad_clicks(_messages(spark, data_dir)))
    return ads.blacklist_candidates(daily, tables.read_ad_blacklist(spark, data_dir), threshold)


def ad_province_city_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks per UTC event date, province, city and ad."""
    return ads.region_daily_clicks(ads.parse_ad_clicks(_messages(spark, data_dir)))


def read_blacklist(spark: SparkSession, target) -> DataFrame:
    """The distinct non-null blacklisted ids of a relational blacklist table
    (a ``JdbcTable`` in production). Read errors fail the job."""
    return ads.blacklisted_ids(read_table(spark, target, "user_id bigint"))


def ad_payment_attribution_job(spark: SparkSession, data_dir: str, task=None, within_hours: int = 24) -> DataFrame:
    """Payments of the task's date range, credited to the ad that their user
    clicked last in the hours before; clicks of blacklisted users don't count."""
    payments = clean_actions(spark, data_dir, task_or_default(task))
    return ad_attribution(payments, stream_blacklist_filter(spark, data_dir), within_hours)
