"""Queries over exported profile records and the person table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import people, records
from shoplens.params import TaskParams
from shoplens.plans.base import profiles, task_or_default
from shoplens.runtime import use_utc
from shoplens.sources import tables


def decode_kv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported profile records turned back into typed profile columns."""
    use_utc(spark)
    return records.decode_profile_records(tables.read_profile_records(spark, data_dir))


def encode_kv_records(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Session profiles (date range only, no filter) as key=value records."""
    t = task_or_default(task)
    unfiltered = TaskParams(start_date=t.start_date, end_date=t.end_date)
    return records.encode_profile_records(profiles(spark, data_dir, unfiltered))


def update_kv_field(spark: SparkSession, data_dir: str, field: str = "sex", value: str = "unknown") -> DataFrame:
    """Every record with the first occurrence of ``field`` rewritten to ``value``."""
    return records.update_record_field(tables.read_profile_records(spark, data_dir), field, value)


def group_member_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """People grouped by exact address, each group with every member's sorted label."""
    return people.group_member_labels(tables.read_person(spark, data_dir))
