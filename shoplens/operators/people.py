"""Grouping of the person table by address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def member_label():
    def part(name):
        return F.coalesce(F.col(name), F.lit("null"))

    return F.concat(
        F.lit("addr: "), part("addr"), F.lit(" name: "), part("name"), F.lit(" age: "), part("age")
    )


def group_member_labels(people: DataFrame) -> DataFrame:
    """One row per exact address (NULL is one group) with every member's
    label, repeats kept, sorted by code point."""
    return people.groupBy("addr").agg(
        F.array_sort(F.collect_list(member_label())).alias("labels")
    )
