"""Cleaning of the raw action log into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.lists import parse_id_list
from shoplens.functions.times import format_padded, parse_action_time

MISSING_ID = -1
_ID_COLUMNS = ["user_id", "page_id", "click_category_id", "click_product_id", "city_id"]
LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def has_session(session_id=None):
    sid = F.col("session_id") if session_id is None else session_id
    return sid.isNotNull() & (sid != "")


def _missing_to_null(name: str):
    c = F.col(name)
    return F.when(c != MISSING_ID, c).alias(name)


def clean_action_columns():
    """Projection from raw action columns to clean ones (session filter apart)."""
    return [
        F.col("date").try_cast("date").alias("date"),
        _missing_to_null("user_id"),
        F.col("session_id"),
        _missing_to_null("page_id"),
        parse_action_time(F.col("action_time")).alias("action_time"),
        F.nullif(F.col("search_keyword"), F.lit("")).alias("search_keyword"),
        _missing_to_null("click_category_id"),
        _missing_to_null("click_product_id"),
        *[parse_id_list(F.col(c)).alias(c) for c in LIST_COLUMNS],
        _missing_to_null("city_id"),
    ]


def normalize_actions(raw: DataFrame) -> DataFrame:
    """Typed actions: rows without a session id dropped, -1 and '' to NULL,
    times parsed (NULL when invalid), comma lists to ``array<bigint>``.

    A pure projection and filter: no shuffle, and it fuses into the scan's
    code-generated stage.
    """
    return raw.where(has_session()).select(*clean_action_columns())


def normalize_action_times(raw: DataFrame) -> DataFrame:
    """Each raw action time beside its zero-padded rewrite (NULL if invalid)."""
    return raw.select(
        F.col("action_time"),
        format_padded(parse_action_time(F.col("action_time"))).alias("action_time_padded"),
    )


def sessionless_actions(raw: DataFrame) -> DataFrame:
    """Raw rows that have no session id, with the reason they were set aside."""
    return raw.where(~has_session(F.coalesce(F.col("session_id"), F.lit("")))).withColumn(
        "reason",
        F.when(F.col("session_id").isNull(), F.lit("null session_id")).otherwise(
            F.lit("empty session_id")
        ),
    )
