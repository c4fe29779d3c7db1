"""Validation of dimension tables that must hold one row per key.

Exact repeats of a row count once. A key whose rows differ is ambiguous and
is set aside. The check is one partial aggregation per key: the smallest and
largest whole row agree exactly when the key has a single distinct row, so a
key repeated millions of times is still combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bounds(rows: DataFrame, key: str) -> DataFrame:
    values = [c for c in rows.columns if c != key]
    row = F.struct(*[F.col(c) for c in values])
    return rows.groupBy(key).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))


def single_version_rows(rows: DataFrame, key: str) -> DataFrame:
    """One row per key that has exactly one distinct row, values unchanged."""
    values = [c for c in rows.columns if c != key]
    bounds = _bounds(rows, key)
    return bounds.where(F.col("lo").eqNullSafe(F.col("hi"))).select(
        key, *[F.col("lo")[c].alias(c) for c in values]
    )


def conflicting_rows(rows: DataFrame, key: str) -> DataFrame:
    """All distinct rows of keys that have two or more differing rows."""
    bounds = _bounds(rows, key)
    conflicted = bounds.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(key)
    return rows.distinct().join(conflicted, key, "left_semi")
