"""A stored table of session profiles that grows by one day at a time.

Each day stores the new state of the sessions it touched, under its date. The
newest state of every session makes up the whole table. A day's run reads that
day's actions and the states that earlier days stored; run again, it replaces
its own states only, so its actions count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.bits import bitmaps, has_bit
from shoplens.operators.sessions import extend_rollup, session_profiles, session_rollup
from shoplens.plans.base import clean_actions, loaded_users, task_or_default
from shoplens.runtime import run_folder
from shoplens.schemas import PROFILE_COLUMNS, SESSION_STATES
from shoplens.sources.versions import read_latest_partitions, write_version

#: Bits for each session of a day; of the other sessions, one in so many passes.
BITS_PER_SESSION = 32


def stored_states(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every stored state: one row per day and session that the day touched."""
    return read_latest_partitions(spark, table_dir, "date", SESSION_STATES)


def newest_states(states: DataFrame) -> DataFrame:
    """The newest state of each session."""
    state = F.struct(*SESSION_STATES.fieldNames())
    return states.groupBy("session_id").agg(F.max_by(state, "date").alias("state")).select("state.*")


def stored_profiles(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """The profiles of all sessions up to the last stored day."""
    return session_profiles(newest_states(stored_states(spark, table_dir)), loaded_users(spark, data_dir))


def likely_touched(states: DataFrame, actions: DataFrame) -> DataFrame:
    """The ``states`` of all sessions in ``actions``, and of a few others.

    Each session of ``actions`` sets a bit under its hash. Every task gets these
    bits, 4 bytes a session, so states are sifted where they are read.
    """
    sessions = actions.agg(F.approx_count_distinct("session_id")).first()[0]
    slot = F.pmod(F.xxhash64("session_id"), F.lit(BITS_PER_SESSION * sessions + 1)).alias("slot")
    marks = F.broadcast(bitmaps(actions.select(slot), "slot"))
    sifted = states.withColumn("slot", slot)
    found = (F.bitmap_bucket_number("slot") == F.col("bucket")) & has_bit("seen", "slot")
    return sifted.join(marks, found, "left_semi").drop("slot")


def add_day(spark: SparkSession, actions: DataFrame, day: dt.date, table_dir: str) -> None:
    """Add the clean ``actions`` of ``day`` to the stored table."""
    today = session_rollup(actions)
    earlier = stored_states(spark, table_dir).where(F.col("date") < F.lit(day))
    states = extend_rollup(today, newest_states(likely_touched(earlier, actions))).withColumn("date", F.lit(day))
    write_version(states, table_dir, partition_by=["date"])


def session_profiles_incremental(spark: SparkSession, data_dir: str, task=None, work_dir: str | None = None) -> DataFrame:
    """Keep session profiles up to date day by day; returns each day's changes."""
    t = task_or_default(task)
    table_dir = f"{work_dir or run_folder(spark, 'session_profiles')}/profiles"
    for n in range((t.end_date - t.start_date).days + 1):
        day = t.start_date + dt.timedelta(days=n)
        add_day(spark, clean_actions(spark, data_dir, t.with_dates(day, day)), day, table_dir)
    users = loaded_users(spark, data_dir).select("user_id", "age", "professional", "sex", "city")
    return stored_states(spark, table_dir).join(users, "user_id").select("date", *PROFILE_COLUMNS)
