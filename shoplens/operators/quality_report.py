"""How sound the stored action rows of each load date are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.lists import has_bad_item
from shoplens.functions.times import format_padded, parse_action_time
from shoplens.operators.cleaning import LIST_COLUMNS, MISSING_ID, has_session

COUNTS = [
    "row_count", "repeated_rows", "no_session_rows", "bad_time_rows", "other_day_rows",
    "unknown_user_rows", "unknown_product_rows", "bad_list_rows",
]
#: Rows that one task compares with each other, about.
ROWS_PER_TASK = 250_000


def _unknown(actions: DataFrame, column: str, known: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per date whose ``column`` is an id that ``known`` lacks.

    Rows are first counted per id, so a very busy user is one row in the join.
    """
    ids = actions.where(F.col(column) != MISSING_ID).groupBy("date", F.col(column).alias(key)).agg(F.count("*").alias(name))
    return ids.join(known.select(key).distinct(), key, "left_anti").select("date", name)


def action_quality(raw: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Per load date, the number of raw rows and of those with each fault.

    A row counts under every fault that it has, each repeat of it too. Equal
    rows are combined first and judged once. As most rows differ, they are dealt
    to tasks before they are combined; the number of tasks follows from the
    number of rows, so a task's memory stays the same however many there are.
    """
    tasks = raw.count() // ROWS_PER_TASK + 1
    rows = raw.repartition(tasks, *raw.columns).groupBy(*raw.columns).agg(F.count("*").alias("n"))
    padded = format_padded(parse_action_time(F.col("action_time")))

    def having(fault: Column, name: str) -> Column:
        return F.when(fault, F.col("n")).otherwise(0).alias(name)

    faults = rows.select(
        "date",
        F.col("n").alias("row_count"),
        (F.col("n") - 1).alias("repeated_rows"),
        having(~has_session(F.coalesce("session_id", F.lit(""))), "no_session_rows"),
        having(padded.isNull(), "bad_time_rows"),
        having(F.substring(padded, 1, 10) != F.col("date"), "other_day_rows"),
        having(reduce(Column.__or__, [F.coalesce(has_bad_item(F.col(c)), F.lit(False)) for c in LIST_COLUMNS]), "bad_list_rows"),
    )
    parts = [
        _unknown(raw, "user_id", users, "user_id", "unknown_user_rows"),
        _unknown(raw, "click_product_id", products, "product_id", "unknown_product_rows"),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, faults)
    return together.groupBy("date").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS])
