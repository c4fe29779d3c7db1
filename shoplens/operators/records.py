"""Session profiles as pipe-delimited ``key=value`` records, both ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import kv
from shoplens.functions.lists import INTEGER_TEXT, join_list
from shoplens.functions.times import format_padded, parse_padded_time


def _integer(text, type_name: str):
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def decode_profile_records(records: DataFrame) -> DataFrame:
    """Typed profile columns from ``record_id, record`` rows.

    For each key the first piece with that exact key and a non-empty value
    wins; values keep any later ``=``. Bad numbers and times become NULL.
    """
    pairs = kv.key_value_pairs(F.col("record"))
    value = {key: kv.first_value(F.col("_pairs"), key) for key in kv.PROFILE_KEYS}
    words = F.filter(F.split(value["searchwords"], ","), lambda w: w != "")
    categories = F.filter(
        F.transform(F.split(value["clickCategoryIds"], ","), lambda c: _integer(c, "bigint")),
        lambda c: c.isNotNull(),
    )
    return records.withColumn("_pairs", pairs).select(
        "record_id",
        value["sessionid"].alias("session_id"),
        words.alias("search_keywords"),
        categories.alias("click_category_ids"),
        _integer(value["visitLength"], "bigint").alias("visit_length"),
        _integer(value["stepLength"], "bigint").alias("step_length"),
        parse_padded_time(value["startTime"]).alias("start_time"),
        _integer(value["age"], "int").alias("age"),
        value["professional"].alias("professional"),
        value["sex"].alias("sex"),
        value["city"].alias("city"),
    )


def profile_record(profiles: DataFrame):
    """The record text of a session profile, keys in their stored order."""
    fields = [
        ("sessionid", F.col("session_id")),
        ("searchwords", join_list(F.col("search_keywords"))),
        ("clickCategoryIds", join_list(F.col("click_category_ids").cast("array<string>"))),
        ("visitLength", F.col("visit_length").cast("string")),
        ("stepLength", F.col("step_length").cast("string")),
        ("startTime", format_padded(F.col("start_time"))),
        ("age", F.col("age").cast("string")),
        ("professional", F.col("professional")),
        ("sex", F.col("sex")),
        ("city", F.col("city")),
    ]
    return kv.encode(fields)


def encode_profile_records(profiles: DataFrame) -> DataFrame:
    return profiles.select("session_id", profile_record(profiles).alias("record"))


def update_record_field(records: DataFrame, field: str, value: str) -> DataFrame:
    return records.select("record_id", kv.set_field(F.col("record"), field, value).alias("record"))


def encode_category_counts(counts: DataFrame) -> DataFrame:
    """Category counts as ``categoryid=..|clickCount=..|..`` records."""
    fields = [
        ("categoryid", F.col("category_id").cast("string")),
        ("clickCount", F.col("click_count").cast("string")),
        ("orderCount", F.col("order_count").cast("string")),
        ("payCount", F.col("pay_count").cast("string")),
    ]
    return counts.select("category_id", kv.encode(fields).alias("record"))
