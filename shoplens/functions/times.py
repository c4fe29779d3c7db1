"""Action-time text: ``yyyy-MM-dd H:m:s`` with hour, minute and second of one
or two digits. Anything else, and impossible dates or times, is NULL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, two-digit month and day, one space, then H:m:s with one or
# two digits each and nothing before or after.
ACTION_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
ACTION_TIME_PATTERN = "yyyy-MM-dd H:m:s"
PADDED_PATTERN = "yyyy-MM-dd HH:mm:ss"
PADDED_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_HOUR_PATTERN = "yyyy-MM-dd_HH"


def parse_action_time(text: Column) -> Column:
    """Timestamp of an action-time text, NULL when invalid.

    The pattern parser rejects hour 24 and above, minute or second 60 and
    above and dates that do not exist; the shape check rejects other layouts.
    """
    return F.when(
        text.rlike(ACTION_TIME_SHAPE),
        F.try_to_timestamp(text, F.lit(ACTION_TIME_PATTERN)),
    )


def format_padded(ts: Column) -> Column:
    """A timestamp written ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, PADDED_PATTERN)


def parse_padded_time(text: Column) -> Column:
    """Timestamp of strict ``yyyy-MM-dd HH:mm:ss`` text, NULL when invalid."""
    return F.when(
        text.rlike(PADDED_SHAPE), F.try_to_timestamp(text, F.lit(PADDED_PATTERN))
    )


def date_hour(ts: Column) -> Column:
    """The ``yyyy-MM-dd_HH`` stratum of a timestamp."""
    return F.date_format(ts, DATE_HOUR_PATTERN)


def whole_seconds_between(start: Column, end: Column) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)
