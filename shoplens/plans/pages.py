"""Page conversion along a target flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import flows
from shoplens.operators.pages import page_conversion_rate as _rate
from shoplens.params import parse_page_flow
from shoplens.plans.base import clean_actions, task_or_default


def page_conversion_rate(spark: SparkSession, data_dir: str, task=None, flow: str = "1,2,3,4") -> DataFrame:
    """One-step conversion rates for the flow over all sessions in range."""
    t = task_or_default(task)
    return _rate(clean_actions(spark, data_dir, t), parse_page_flow(flow))


def page_flow_sessions(spark: SparkSession, data_dir: str, task=None, flow: str = "1,2,3,4") -> DataFrame:
    """Sessions that went through the whole flow in order, and how long it took them."""
    return flows.page_flow_sessions(clean_actions(spark, data_dir, task_or_default(task)), parse_page_flow(flow))
