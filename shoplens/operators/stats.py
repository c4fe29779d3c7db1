"""Session statistics: totals, length distributions and approximate quantiles.

The report is one global aggregation of conditional counts: each task adds up
its sessions per bucket and only one partial row per task is merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.buckets import STEP_LENGTH_BUCKETS, VISIT_LENGTH_BUCKETS, in_bucket

ALL, VISIT, STEP = "all", "visit", "step"
TOTAL_BUCKET = "session_count"
QUANTILE_LEVELS = (0.5, 0.9, 0.99)


def _report_cells():
    cells = [(ALL, TOTAL_BUCKET, F.count(F.lit(1)))]
    for label, low, high in VISIT_LENGTH_BUCKETS:
        cells.append((VISIT, label, F.count_if(in_bucket(F.col("visit_length"), low, high))))
    for label, low, high in STEP_LENGTH_BUCKETS:
        cells.append((STEP, label, F.count_if(in_bucket(F.col("step_length"), low, high))))
    return cells


def session_length_report(kept: DataFrame) -> DataFrame:
    """``measure, bucket, session_count`` rows: the total (always present) and
    every non-empty visit-length and step-length bucket."""
    cells = _report_cells()
    one_row = kept.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(cells)])
    rows = one_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(measure).alias("measure"),
                        F.lit(bucket).alias("bucket"),
                        F.col(f"c{i}").cast("bigint").alias("session_count"),
                    )
                    for i, (measure, bucket, _) in enumerate(cells)
                ]
            )
        )
    )
    return rows.where((F.col("measure") == ALL) | (F.col("session_count") > 0))


def session_count(kept: DataFrame) -> DataFrame:
    return kept.agg(F.count(F.lit(1)).alias("session_count"))


def _histogram(kept: DataFrame, measure: str) -> DataFrame:
    report = session_length_report(kept)
    return report.where(F.col("measure") == measure).select("bucket", "session_count")


def visit_length_histogram(kept: DataFrame) -> DataFrame:
    """Sessions per visit-length bucket; sessions of 0 s or no time are in none."""
    return _histogram(kept, VISIT)


def step_length_histogram(kept: DataFrame) -> DataFrame:
    return _histogram(kept, STEP)


def visit_length_quantiles(kept: DataFrame, levels=QUANTILE_LEVELS, accuracy: int = 10000) -> DataFrame:
    """Approximate visit-length percentiles (rank error about N / accuracy).

    ``percentile_approx`` merges per-task sketches, so no task sees all values.
    """
    timed = kept.where(F.col("visit_length").isNotNull())
    agg = timed.agg(
        F.percentile_approx("visit_length", list(levels), accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    ps = F.array(*[F.lit(float(p)) for p in levels])
    return agg.where(F.col("n") > 0).select(
        F.inline(
            F.transform(
                ps,
                lambda p, i: F.struct(
                    p.alias("p"), F.get(F.col("q"), i).cast("bigint").alias("visit_length_q")
                ),
            )
        )
    )
