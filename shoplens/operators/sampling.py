"""Hour-stratified session sampling.

A budget of sessions is split evenly over the days with sessions and then over
each day's start hours in proportion to their sessions, rounding down. From
each hour exactly its quota of sessions is drawn, uniformly without
replacement: sessions are ordered by a seeded 64-bit hash of their id and the
first ``quota`` are kept, so the draw depends only on the seed and the ids.

To keep every hour out of a single task, a session is only a candidate when
its hash falls below a per-hour threshold sized for about ``quota + 10 *
sqrt(quota) + 10`` candidates; hours that get fewer candidates than their
quota (vanishingly rare) take all their sessions instead, so the result is
exact either way. Only candidates are ranked per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.runtime import checkpoint_root

_STRATUM = ["start_date", "start_hour"]
# Largest quota table (rows, one per start hour) joined by broadcast.
BROADCAST_STRATA = 1_000_000
_TWO_POW_63 = 9223372036854775808.0


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integers."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def with_stratum(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("start_time").isNotNull()).withColumns(
        {
            "start_date": F.to_date("start_time"),
            "start_hour": F.hour("start_time").cast("int"),
        }
    )


def sessions_per_hour(sessions: DataFrame) -> DataFrame:
    """Sessions by the date and hour in which they start."""
    return with_stratum(sessions).groupBy(*_STRATUM).agg(
        F.count(F.lit(1)).alias("session_count")
    )


def hourly_quota(per_hour: DataFrame, budget: int) -> DataFrame:
    """``quota = min(n, n * (budget div days) div day_total)`` per start hour.

    The per-hour table (one row per start hour) is checkpointed first, so the
    day count and the quotas are computed from the same rows and the sessions
    behind them are rolled up once.
    """
    checkpoint_root(per_hour.sparkSession)
    per_hour = per_hour.checkpoint(eager=True)
    days = per_hour.select(F.count_distinct("start_date")).scalar()
    per_day = int_div(F.lit(int(budget)).cast("bigint"), days)
    day_total = F.sum("session_count").over(Window.partitionBy("start_date"))
    n = F.col("session_count")
    return per_hour.select(
        *_STRATUM,
        "session_count",
        F.least(n, int_div(n * per_day, day_total)).cast("bigint").alias("quota"),
    )


def draw_key(seed: int, session_id: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), session_id)


def stratified_sample(sessions: DataFrame, quotas: DataFrame, seed: int, margin: float = 10.0) -> DataFrame:
    """Exactly ``quota`` sessions per start hour; all session columns kept.

    ``margin`` sizes the candidate pool (``quota + margin * sqrt(quota) +
    margin`` expected candidates per hour); it changes cost, never the result.
    """
    checkpoint_root(sessions.sparkSession)
    q = quotas.where(F.col("quota") > 0).select(
        *_STRATUM, F.col("session_count").alias("_n"), "quota"
    ).checkpoint(eager=True)
    # One row per start hour with a quota; broadcast it when its measured row
    # count is small, so a hot hour never gathers in one join partition, and
    # keep the shuffled join (with skew splitting) beyond that.
    small = q.count() <= BROADCAST_STRATA
    if small:
        q = F.broadcast(q)
    keyed = (
        with_stratum(sessions)
        .join(q, _STRATUM)
        .withColumn("_key", draw_key(seed, F.col("session_id")))
        .checkpoint(eager=True)
    )
    share = F.least(
        F.lit(1.0), (F.col("quota") + margin * F.sqrt(F.col("quota")) + margin) / F.col("_n")
    )
    below = F.col("_key").cast("double") < (share * 2 * _TWO_POW_63 - _TWO_POW_63)
    candidate = (share >= 1.0) | below
    found = keyed.where(candidate).groupBy(*_STRATUM).agg(F.count(F.lit(1)).alias("_found"))
    short = (
        q.join(found, _STRATUM, "left")
        .where(F.coalesce(F.col("_found"), F.lit(0)) < F.col("quota"))
        .select(*_STRATUM, F.lit(True).alias("_short"))
    )
    # Short hours are a subset of the quota table, so the same bound holds.
    pool = keyed.join(F.broadcast(short) if small else short, _STRATUM, "left").where(
        candidate | F.coalesce(F.col("_short"), F.lit(False))
    )
    order = Window.partitionBy(*_STRATUM).orderBy("_key", "session_id")
    picked = pool.withColumn("_rank", F.row_number().over(order)).where(
        F.col("_rank") <= F.col("quota")
    )
    return picked.drop("_n", "quota", "_key", "_short", "_rank")
