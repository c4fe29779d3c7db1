"""Pipe-delimited ``key=value`` records, as exported session profiles use them.

A record is split on ``|`` into pieces and each piece at its first ``=`` into
key and value; a piece without ``=`` is a key with no value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys of an exported session profile, in their stored order.
PROFILE_KEYS = [
    "sessionid",
    "searchwords",
    "clickCategoryIds",
    "visitLength",
    "stepLength",
    "startTime",
    "age",
    "professional",
    "sex",
    "city",
]

# Keys of an exported category-count record, in their stored order.
CATEGORY_COUNT_KEYS = ["categoryid", "clickCount", "orderCount", "payCount"]

PIECE_SEPARATOR = "[|]"


def _key(piece: Column) -> Column:
    return F.when(F.instr(piece, "=") > 0, F.substring_index(piece, "=", 1)).otherwise(piece)


def _value(piece: Column) -> Column:
    return F.when(F.instr(piece, "=") > 0, F.substr(piece, F.instr(piece, "=") + 1))


def key_value_pairs(record: Column) -> Column:
    """``array<struct<k, v>>`` of the record's pieces, in order."""
    return F.transform(
        F.split(record, PIECE_SEPARATOR),
        lambda piece: F.struct(_key(piece).alias("k"), _value(piece).alias("v")),
    )


def first_value(pairs: Column, key: str) -> Column:
    """The value of the first piece with exactly ``key`` and a non-empty value."""
    hits = F.filter(pairs, lambda e: (e["k"] == F.lit(key)) & (F.length(e["v"]) > 0))
    return F.get(hits, 0)["v"]


def encode(fields: list[tuple[str, Column]]) -> Column:
    """A record from ``(key, text value)`` pairs; NULL values give ``key=``."""
    return F.concat_ws(
        "|", *[F.concat(F.lit(f"{key}="), F.coalesce(value, F.lit(""))) for key, value in fields]
    )


def set_field(record: Column, key: str, value: str) -> Column:
    """Rewrite the first piece whose key is ``key`` to ``key=value``.

    Trailing empty pieces are dropped, a record without the key keeps its
    other pieces unchanged, and no piece is added.
    """
    pieces = F.split(F.regexp_replace(record, "[|]+$", ""), PIECE_SEPARATOR)
    position = F.array_position(F.transform(pieces, _key), F.lit(key))
    rewritten = F.transform(
        pieces,
        lambda piece, i: F.when(i + 1 == position, F.lit(f"{key}={value}")).otherwise(piece),
    )
    return F.array_join(rewritten, "|")
