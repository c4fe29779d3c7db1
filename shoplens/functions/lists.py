"""Comma-separated id lists stored as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"


def _items(text: Column) -> Column:
    body = F.regexp_replace(F.regexp_replace(text, "^,", ""), ",$", "")
    return F.transform(F.split(body, ","), lambda item: F.trim(item))


def has_bad_item(text: Column) -> Column:
    """Whether an id list has an item that is neither empty nor an integer."""
    return F.exists(_items(text), lambda item: (item != "") & ~item.rlike(INTEGER_TEXT))


def parse_id_list(text: Column) -> Column:
    """An id list as ``array<bigint>``.

    NULL stays NULL. One leading and one trailing comma are removed, the rest
    is split on commas, each item is trimmed of spaces and kept when it is a
    decimal integer that fits a bigint, in order and with repeats.
    """
    numbers = F.transform(
        F.filter(_items(text), lambda item: item.rlike(INTEGER_TEXT)),
        lambda item: item.try_cast("bigint"),
    )
    return F.filter(numbers, lambda n: n.isNotNull())


def join_list(values: Column) -> Column:
    """A list written as comma-joined text; NULL and empty lists give ''."""
    return F.coalesce(F.array_join(values, ","), F.lit(""))
