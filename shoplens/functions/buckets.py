"""Session-length buckets. Bounds are inclusive; labels are the stored ones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Visit-length buckets in seconds: (label, lowest, highest); None = no upper bound.
VISIT_LENGTH_BUCKETS = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
]

# Step-length buckets in actions: (label, lowest, highest).
STEP_LENGTH_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
]


def in_bucket(value: Column, low: int, high: int | None) -> Column:
    cond = value >= low
    return cond if high is None else cond & (value <= high)


def bucket_of(value: Column, buckets) -> Column:
    """The label of the bucket holding ``value``; NULL outside every bucket."""
    expr = None
    for label, low, high in buckets:
        cond = in_bucket(value, low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
