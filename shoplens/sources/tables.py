"""Reading the stored tables of a warehouse folder.

A folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``.
Each reader binds columns by name to the table's fixed schema, so stored
column order and integer widths do not matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens import schemas

ACTIONS = "user_visit_action"
USERS = "user_info"
PRODUCTS = "product_info"
AD_CLICK_LOG = "ad_click_log"
AD_BLACKLIST = "ad_blacklist"
PERSON = "person"
PROFILE_RECORDS = "profile_records"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_bound(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset with the declared ``schema``.

    The Parquet reader binds columns by name (and widens narrower integer
    types), so no schema-inference pass over the files is needed.
    """
    return spark.read.schema(schema).parquet(path)


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bound(spark, table_path(data_dir, ACTIONS), schemas.RAW_ACTIONS)


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored user row, repeats and conflicting versions kept."""
    return read_bound(spark, table_path(data_dir, USERS), schemas.USERS)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bound(spark, table_path(data_dir, PRODUCTS), schemas.PRODUCTS)


def read_ad_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bound(spark, table_path(data_dir, AD_CLICK_LOG), schemas.AD_CLICK_LOG)


def read_ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bound(spark, table_path(data_dir, AD_BLACKLIST), schemas.AD_BLACKLIST)


def read_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bound(spark, table_path(data_dir, PERSON), schemas.PERSON)


def read_profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bound(spark, table_path(data_dir, PROFILE_RECORDS), schemas.PROFILE_RECORDS)


def date_range_filter(raw: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose partition date lies in ``[start, end]``.

    The text comparison on ``yyyy-MM-dd`` reaches the Parquet scan (and prunes
    date partitions of a partitioned table); the date check then drops text
    inside the range that is not a real date.
    """
    date = F.col("date")
    return raw.where(
        date.between(start.isoformat(), end.isoformat())
        & date.try_cast("date").between(F.lit(start), F.lit(end))
    )


def scan_actions_by_date(
    spark: SparkSession, data_dir: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Raw actions filed under a date in ``[start, end]``, before any grouping.

    Selection is by the partition date only, so a session crossing an edge of
    the range is cut there.
    """
    return date_range_filter(read_actions(spark, data_dir), start, end)


def relative_day(as_of: dt.date, days_back: int) -> dt.date:
    """The day ``days_back`` days before ``as_of`` (0 = that day)."""
    return as_of - dt.timedelta(days=days_back)


def scan_relative_day(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, days_back: int = 1
) -> DataFrame:
    """Raw actions of one day relative to ``as_of`` (today in UTC by default)."""
    day = relative_day(as_of or dt.datetime.now(dt.timezone.utc).date(), days_back)
    return scan_actions_by_date(spark, data_dir, day, day)
