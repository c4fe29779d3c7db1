"""Hour-stratified sampling queries over the sessions a task keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens import params as P
from shoplens.operators import sampling
from shoplens.plans.base import kept_sessions, task_or_default
from shoplens.runtime import checkpoint_root


def sessions_per_hour(spark: SparkSession, data_dir: str, task=None) -> DataFrame:
    """Kept sessions counted by the date and hour in which they start."""
    return sampling.sessions_per_hour(kept_sessions(spark, data_dir, task_or_default(task)))


def hourly_sample_quota(
    spark: SparkSession, data_dir: str, task=None, budget: int = P.DEFAULT_SAMPLE_BUDGET
) -> DataFrame:
    """Each start hour's share of a sample budget: even per day, proportional per hour, rounded down."""
    per_hour = sampling.sessions_per_hour(kept_sessions(spark, data_dir, task_or_default(task)))
    return sampling.hourly_quota(per_hour, budget)


def draw_sample(kept: DataFrame, budget: int, seed: int) -> DataFrame:
    """Quotas computed once from ``kept`` and one seeded draw against them.

    The timed sessions with their stratum are checkpointed first, so the
    session pipeline runs once for both the quotas and the draw.
    """
    strata = sampling.with_stratum(kept).select(
        "session_id", "start_time", "search_keywords", "click_category_ids", "start_date", "start_hour"
    )
    checkpoint_root(kept.sparkSession)
    strata = strata.checkpoint(eager=True)
    quotas = sampling.hourly_quota(sampling.sessions_per_hour(strata), budget)
    return sampling.stratified_sample(strata, quotas, seed)


def stratified_session_sample(
    spark: SparkSession, data_dir: str, task=None, budget: int = 1500, seed: int = P.DEFAULT_SEED
) -> DataFrame:
    """Exactly each hour's quota of kept sessions, drawn uniformly and repeatably for ``seed``."""
    kept = kept_sessions(spark, data_dir, task_or_default(task))
    return draw_sample(kept, budget, seed).select(
        "session_id", "start_time", "search_keywords", "click_category_ids"
    )

