"""Ad-click messages: parsing, quarantine, blacklist screening and counts.

A message is identified by its (kafka_partition, kafka_offset) position; rows
repeating a position are copies of one delivery and count once. Producer
retries (the same text under a new offset) are separate messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.adlines import ad_line_fields, encode_ad_line, malformed_reason
from shoplens.functions.times import PADDED_PATTERN
from shoplens.schemas import AD_CLICK_COLUMNS

POSITION = ["kafka_partition", "kafka_offset"]
# Largest blacklist (distinct ids, 8 bytes each) joined by broadcast.
BROADCAST_IDS = 5_000_000
# Tasks that share a user's clicks in a join that is not broadcast.
SHARES = 16


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message position.

    Rows sharing a position are whole copies of one delivery, so a plain
    ``distinct`` is exact here; it plans as a hash aggregation with partial
    aggregation (``dropDuplicates`` on the position would need a sort-based
    aggregation to keep the other columns). A position repeats only as often
    as it was redelivered, so the shuffle is never skewed.
    """
    return log.distinct()


def with_fields(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_fields", ad_line_fields(F.col("value")))


def parse_ad_clicks(messages: DataFrame) -> DataFrame:
    """Typed clicks of the well-formed messages; malformed ones are dropped."""
    parsed = with_fields(messages).where(F.col("_fields").isNotNull())
    return parsed.select(
        *POSITION,
        *[F.col("_fields")[c].alias(c) for c in AD_CLICK_COLUMNS[2:]],
    )


def parse_ad_clicks_with_millis(messages: DataFrame) -> DataFrame:
    """Typed clicks that also keep the epoch milliseconds of the text."""
    parsed = with_fields(messages).where(F.col("_fields").isNotNull())
    return parsed.select(
        *POSITION,
        F.col("_fields")["event_millis"].alias("event_millis"),
        *[F.col("_fields")[c].alias(c) for c in AD_CLICK_COLUMNS[2:]],
    )


def timely_messages(messages: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Messages whose click happened at most ``lateness`` before they arrived."""
    clicked = ad_line_fields(F.col("value"))["event_time"]
    return messages.where(clicked >= F.col("ingest_time") - F.lit(lateness))


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be parsed, unchanged, with the reason."""
    return (
        messages.withColumn("reason", malformed_reason(F.col("value")))
        .where(F.col("reason").isNotNull())
        .select(*POSITION, "ingest_time", "value", "reason")
    )


def blacklisted_ids(blacklist: DataFrame) -> DataFrame:
    """The distinct non-null blacklisted user ids."""
    return blacklist.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame, broadcast_limit: int = BROADCAST_IDS) -> DataFrame:
    """Clicks whose user is not on the blacklist (a left anti-join).

    Up to ``broadcast_limit`` ids are broadcast, so a user with a large share
    of all clicks never gathers in one task. Against a larger blacklist every
    user's clicks are dealt to ``SHARES`` tasks, each of which gets the ids.
    """
    ids = blacklisted_ids(blacklist)
    if ids.limit(broadcast_limit + 1).count() <= broadcast_limit:
        return clicks.join(F.broadcast(ids), "user_id", "left_anti").select(*AD_CLICK_COLUMNS)
    dealt = clicks.withColumn("_share", F.pmod(F.xxhash64(*POSITION), F.lit(SHARES)).cast("int"))
    ids = ids.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return dealt.join(ids, ["user_id", "_share"], "left_anti").select(*AD_CLICK_COLUMNS)


def user_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC event date, user and ad (partial aggregation first)."""
    return clicks.groupBy(F.to_date("event_time").alias("date"), "user_id", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def daily_reach_sketches(clicks: DataFrame, lg_k: int = 14) -> DataFrame:
    """A mergeable HyperLogLog sketch of the users per UTC date and ad.

    Sketches start small and grow with the count, so the many small groups
    stay cheap; day sketches can later be unioned into longer periods with
    ``hll_union_agg``.
    """
    return clicks.groupBy(F.to_date("event_time").alias("date"), "ad_id").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("users_sketch")
    )


def daily_reach_approx(clicks: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per UTC date and ad.

    With ``lg_k`` 14 the relative standard error is about 0.8%, and small
    counts are kept almost exactly.
    """
    return daily_reach_sketches(clicks, lg_k).select(
        "date", "ad_id", F.hll_sketch_estimate("users_sketch").alias("users_approx")
    )


def epoch_conversions(clicks_with_millis: DataFrame) -> DataFrame:
    """Epoch milliseconds to UTC second-precision text and back."""
    text = F.date_format(F.timestamp_millis(F.col("event_millis")), PADDED_PATTERN)
    back = F.unix_timestamp(text, PADDED_PATTERN) * 1000
    return clicks_with_millis.select(
        *POSITION,
        "event_millis",
        text.alias("event_text"),
        back.cast("bigint").alias("back_millis"),
    )


def ad_lines(clicks_with_millis: DataFrame) -> DataFrame:
    """The message text of each click: ``millis province city user_id ad_id``."""
    return clicks_with_millis.select(
        encode_ad_line(
            F.col("event_millis"), F.col("province"), F.col("city"), F.col("user_id"), F.col("ad_id")
        ).alias("value")
    )


def blacklist_candidates(daily: DataFrame, blacklist: DataFrame, threshold: int) -> DataFrame:
    """Users who clicked one ad more than ``threshold`` times in a UTC day.

    ``daily`` is ``user_daily_clicks`` output. Per user: the number of days
    with such an ad, the highest daily count, and whether the user is already
    on the blacklist (new ones are what the blacklist insert takes).
    """
    over = daily.where(F.col("click_count") > F.lit(int(threshold))).groupBy("user_id").agg(
        F.count_distinct("date").alias("offending_days"),
        F.max("click_count").alias("max_daily_clicks"),
    )
    listed = blacklisted_ids(blacklist).withColumn("already_listed", F.lit(True))
    return over.join(listed, "user_id", "left").select(
        "user_id",
        "offending_days",
        "max_daily_clicks",
        F.coalesce(F.col("already_listed"), F.lit(False)).alias("already_listed"),
    )


def region_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC event date, province, city and ad."""
    return clicks.groupBy(F.to_date("event_time").alias("date"), "province", "city", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def message_audit(log: DataFrame, blacklist: DataFrame, emitted: DataFrame, malformed: DataFrame) -> DataFrame:
    """What became of every message, for each message that went wrong or not.

    ``emitted`` and ``malformed`` hold the positions that a job wrote. Returns
    one row per position with ``delivered`` (its rows in the log), the
    ``expected`` outcome and how often it was ``written`` to each output.
    """
    outcome = (
        F.when(malformed_reason(F.col("value")).isNotNull(), "malformed")
        .when(F.col("_listed"), "blacklisted")
        .otherwise("emitted")
    )
    messages = log.groupBy(*POSITION, "value").agg(F.count("*").alias("delivered"))
    clicks = parse_ad_clicks(messages)
    passed = drop_blacklisted(clicks, blacklist).select(*POSITION, F.lit(False).alias("_passed"))
    expected = (
        messages.join(passed, POSITION, "left")
        .withColumn("_listed", F.col("_passed").isNull())
        .select(*POSITION, "delivered", outcome.alias("expected"))
    )
    written = (
        emitted.select(*POSITION, F.lit(1).alias("as_click"), F.lit(0).alias("as_malformed"))
        .union(malformed.select(*POSITION, F.lit(0), F.lit(1)))
        .groupBy(*POSITION)
        .agg(F.sum("as_click").alias("as_click"), F.sum("as_malformed").alias("as_malformed"))
    )
    return expected.join(written, POSITION, "full").fillna(0, ["delivered", "as_click", "as_malformed"])


def audit_report(audit: DataFrame) -> DataFrame:
    """Messages per topic partition by outcome; ``wrong`` counts those that are
    missing, repeated or in the wrong output."""
    right = (
        F.col("expected").isNotNull()
        & (F.col("as_click") == (F.col("expected") == "emitted").cast("int"))
        & (F.col("as_malformed") == (F.col("expected") == "malformed").cast("int"))
    )
    return audit.groupBy("kafka_partition").agg(
        F.sum("delivered").alias("delivered_rows"),
        F.count("expected").alias("message_count"),
        F.sum("as_malformed").alias("malformed_count"),
        F.count_if(F.col("expected") == "blacklisted").alias("blacklisted_count"),
        F.sum("as_click").alias("emitted_count"),
        F.count_if(~F.coalesce(right, F.lit(False))).alias("wrong"),
    )
