"""Task filters over session profiles.

Each filter is a Column predicate, so a task's active filters fold into one
``where`` that Catalyst can push and combine. Text matches are exact and
case-sensitive with no trimming; with a filter on, a NULL value fails it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.params import TaskParams


def age_in_range(start_age: int | None, end_age: int | None) -> Column | None:
    """``start_age <= age <= end_age``; off unless both bounds are given."""
    if start_age is None or end_age is None:
        return None
    return F.col("age").between(F.lit(start_age), F.lit(end_age))


def value_in(column: str, items: Sequence[str] | None) -> Column | None:
    """The column equals one of ``items``; off when there are no items."""
    if not items:
        return None
    return F.col(column).isin(list(items))


def value_equals(column: str, value: str | None) -> Column | None:
    if value is None or value == "":
        return None
    return F.col(column) == F.lit(value)


def overlaps(column: str, items: Sequence | None) -> Column | None:
    """The array column shares at least one element with ``items``."""
    if not items:
        return None
    return F.arrays_overlap(F.col(column), F.array(*[F.lit(i) for i in items]))


def clicked_any(category_ids: Sequence[int] | None) -> Column | None:
    if not category_ids:
        return None
    return F.arrays_overlap(
        F.col("click_category_ids"), F.array(*[F.lit(int(i)).cast("bigint") for i in category_ids])
    )


def task_predicate(params: TaskParams) -> Column | None:
    """The conjunction of the task's active filters, or None when all are off."""
    parts = [
        age_in_range(params.start_age, params.end_age),
        value_in("professional", params.professionals),
        value_in("city", params.cities),
        value_equals("sex", params.sex),
        overlaps("search_keywords", params.keywords),
        clicked_any(params.category_ids),
    ]
    active = [p for p in parts if p is not None]
    if not active:
        return None
    pred = active[0]
    for p in active[1:]:
        pred = pred & p
    return pred


def keep(profiles: DataFrame, predicate: Column | None) -> DataFrame:
    """Profiles passing ``predicate`` (all of them when it is None)."""
    if predicate is None:
        return profiles
    return profiles.where(F.coalesce(predicate, F.lit(False)))


def filter_sessions_by_task(profiles: DataFrame, params: TaskParams) -> DataFrame:
    return keep(profiles, task_predicate(params))
