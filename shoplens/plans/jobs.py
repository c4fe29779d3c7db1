"""End-to-end jobs: validated parameters in, tables written, results returned.

Every job takes the folder of stored tables and, optionally, where to write.
Without an output location a job writes under a fresh folder of the shared
checkpoint root (``spark.checkpoint.dir``). Outputs that a later run replaces
are written as new versions (``shoplens.sources.versions``), so no job deletes
files. Relational result tables are ``JdbcTable`` targets in production; the
default is a ``ParquetTable`` with the same replace and append behaviour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens import params as P
from shoplens import schemas
from shoplens.functions.lists import join_list
from shoplens.functions.times import format_padded
from shoplens.operators import ads, categories as cat, stats
from shoplens.operators.cleaning import normalize_actions, sessionless_actions
from shoplens.operators.dimensions import conflicting_rows, single_version_rows
from shoplens.operators.pages import page_conversion_rate as _page_rate
from shoplens.operators.products import conflicting_products, loadable_products
from shoplens.operators.records import encode_profile_records
from shoplens.plans.base import clean_actions, kept_sessions, profiles
from shoplens.plans.categories import new_task_id, tag_with_task_id
from shoplens.plans.sampling import draw_sample
from shoplens.runtime import checkpoint_root, run_folder, use_utc
from shoplens.sources import tables
from shoplens.sources.adtopic import KafkaTopic, TextFolder, publish_lines
from shoplens.sources.relational import (
    JdbcTable,
    ParquetTable,
    Target,
    append_new_rows,
    overwrite_table,
    read_table,
)
from shoplens.sources.versions import read_latest, read_latest_partitions, write_version

TOP_CATEGORY_COLUMNS = ["task_id", "category_id", "click_count", "order_count", "pay_count"]
SESSION_EXTRACT_COLUMNS = ["task_id", "session_id", "start_time", "search_keywords", "click_category_ids"]


def jdbc_top_category_table(url: str, properties: dict, table: str = "top10_category") -> JdbcTable:
    """The relational top-ten category table.

    Spark creates text columns as the database's unbounded text type, so no
    id is cut.
    """
    return JdbcTable(url, table, properties)


def jdbc_session_extract_table(url: str, properties: dict, table: str = "session_extract") -> JdbcTable:
    """The relational session sample table, with unbounded text columns."""
    return JdbcTable(url, table, properties)


def _folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else run_folder(spark, job)


def _target(spark: SparkSession, target: Target | None, job: str, table: str) -> Target:
    return target or ParquetTable(f"{run_folder(spark, job)}/{table}")


def ranked_top(stored: DataFrame) -> DataFrame:
    """Number the stored top rows 1..n (at most ten rows, so one window)."""
    order = Window.orderBy(*cat.popularity_order())
    return stored.select(
        "task_id", F.row_number().over(order).cast("int").alias("rank"), "category_id", *cat.COUNT_COLUMNS
    )


def session_stat_job(
    spark: SparkSession,
    data_dir: str,
    task_json: str = P.DEFAULT_TASK_JSON,
    task_id: str | None = None,
    top_target: Target | None = None,
    report_dir: str | None = None,
    show: bool = True,
) -> DataFrame:
    """The flagship batch run.

    Validates the task, keeps the matching sessions, writes the session length
    report and replaces the top-category table with this run's ten rows, then
    prints and returns them ranked.
    """
    use_utc(spark)
    task = P.TaskParams.from_json(task_json)
    run_id = task_id or new_task_id()
    actions = clean_actions(spark, data_dir, task)
    # The kept sessions feed two outputs; checkpoint the narrow columns both
    # need so the session roll-up runs once.
    checkpoint_root(spark)
    kept = (
        kept_sessions(spark, data_dir, task, actions)
        .select("session_id", "visit_length", "step_length")
        .checkpoint(eager=True)
    )
    report_dir = _folder(spark, report_dir, "session_stat_report")
    report = stats.session_length_report(kept).withColumn("task_id", F.lit(run_id))
    write_version(report, report_dir)

    counts = cat.counts_of_sessions(cat.per_session_counts(cat.explode_category_events(actions)), kept)
    top = cat.top_categories(counts, 10).select(F.lit(run_id).alias("task_id"), "category_id", *cat.COUNT_COLUMNS)
    target = _target(spark, top_target, "session_stat_job", "top10_category")
    overwrite_table(top, target)
    result = ranked_top(read_table(spark, target))
    if show:
        result.orderBy("rank").show(truncate=False)
    return result


def jdbc_overwrite_top_categories(
    spark: SparkSession, data_dir: str, task_id: str | None = None, target: Target | None = None
) -> DataFrame:
    """Replace the whole top-category table with this run's ten rows."""
    target = _target(spark, target, "top_categories", "top10_category")
    overwrite_table(tag_with_task_id(spark, data_dir, task_id=task_id or new_task_id()), target)
    return read_table(spark, target).select(*TOP_CATEGORY_COLUMNS)


def session_extract_rows(sample: DataFrame, task_id: str) -> DataFrame:
    """Sampled sessions in the stored shape: times as text, lists comma-joined."""
    return sample.select(
        F.lit(task_id).alias("task_id"),
        "session_id",
        format_padded(F.col("start_time")).alias("start_time"),
        join_list(F.col("search_keywords")).alias("search_keywords"),
        join_list(F.col("click_category_ids").cast("array<string>")).alias("click_category_ids"),
    )


def jdbc_append_session_sample(
    spark: SparkSession,
    data_dir: str,
    task_id: str | None = None,
    target: Target | None = None,
    budget: int = 1500,
    seed: int = P.DEFAULT_SEED,
) -> DataFrame:
    """Append a stratified sample to the session sample table; return the rows
    this run added."""
    return session_sample_job(
        spark, data_dir, P.DEFAULT_TASK_JSON, task_id=task_id, budget=budget, seed=seed, target=target
    )


def session_sample_job(
    spark: SparkSession,
    data_dir: str,
    task_json: str = P.DEFAULT_TASK_JSON,
    task_id: str | None = None,
    budget: int = P.DEFAULT_SAMPLE_BUDGET,
    seed: int = P.DEFAULT_SEED,
    target: Target | None = None,
) -> DataFrame:
    """Draw the task's hour-stratified sample once and append it.

    Sessions already stored under ``task_id`` are not added again, so a run can
    be repeated after a failure.
    """
    use_utc(spark)
    task = P.TaskParams.from_json(task_json)
    if budget < 0:
        raise P.TaskError("the sample budget must not be negative")
    run_id = task_id or new_task_id()
    sample = draw_sample(kept_sessions(spark, data_dir, task), budget, seed)
    target = _target(spark, target, "session_sample", "session_extract")
    append_new_rows(spark, session_extract_rows(sample, run_id), target, ["task_id", "session_id"])
    return read_table(spark, target).where(F.col("task_id") == run_id).select(*SESSION_EXTRACT_COLUMNS)


def daily_session_report_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = P.DEFAULT_AS_OF,
    days_back: int = P.DEFAULT_DAYS_BACK,
    task_json: str = P.DEFAULT_TASK_JSON,
    out_dir: str | None = None,
) -> DataFrame:
    """Session total and length distributions for one day before ``as_of``
    (today when None), written under ``run_date=<day>``."""
    use_utc(spark)
    day = tables.relative_day(as_of or dt.datetime.now(dt.timezone.utc).date(), days_back)
    task = P.TaskParams.from_json(task_json).with_dates(day, day)
    report = stats.session_length_report(kept_sessions(spark, data_dir, task))
    path = f"{_folder(spark, out_dir, 'daily_session_report')}/run_date={day.isoformat()}"
    write_version(report, path)
    return read_latest(spark, path).select("measure", "bucket", "session_count")


def page_conversion_job(
    spark: SparkSession,
    data_dir: str,
    task_json: str = P.DEFAULT_TASK_JSON,
    flow: str | None = None,
    task_id: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Conversion rates along the flow, written under ``task_id=<id>``."""
    use_utc(spark)
    task = P.TaskParams.from_json(task_json)
    flow_ids = P.parse_page_flow(flow if flow is not None else ",".join(map(str, task.page_flow or ())))
    run_id = task_id or new_task_id()
    rates = _page_rate(clean_actions(spark, data_dir, task), flow_ids)
    path = f"{_folder(spark, out_dir, 'page_conversion')}/task_id={run_id}"
    write_version(rates.select(F.lit(run_id).alias("task_id"), "step", "pair_count", "rate"), path)
    return read_latest(spark, path).select("task_id", "step", "pair_count", "rate")


# Characters that an exported line may not hold, the escape character first.
_ESCAPES = {"\\": "\\x5C", "\n": "\\x0A", "\r": "\\x0D"}


def _on_one_line(text: Column) -> Column:
    for char, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(escape))
    return text


def _with_line_breaks(text: Column) -> Column:
    for char, escape in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(escape), F.lit(char))
    return text


def profile_export_job(
    spark: SparkSession, data_dir: str, task_json: str = P.DEFAULT_TASK_JSON, out_dir: str | None = None
) -> DataFrame:
    """Session profiles of the task's dates (no filter) as text records, one
    line per session.

    Backslashes and line breaks inside a record are written as ``\\x5C``,
    ``\\x0A`` and ``\\x0D``, so that a record never spans lines; the returned
    records hold them again.
    """
    task = P.TaskParams.from_json(task_json)
    dates_only = P.TaskParams(start_date=task.start_date, end_date=task.end_date)
    path = _folder(spark, out_dir, "profile_export")
    lines = encode_profile_records(profiles(spark, data_dir, dates_only)).select(
        _on_one_line(F.col("record")).alias("value")
    )
    write_version(lines, path, fmt="text")
    lines = read_latest(spark, path, fmt="text").select(_with_line_breaks(F.col("value")).alias("value"))
    first = F.substring_index(F.col("value"), "|", 1)
    return lines.select(
        F.substr(first, F.lit(len("sessionid=") + 1)).alias("session_id"), F.col("value").alias("record")
    )


def load_actions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw action log into a date-partitioned table of clean rows.

    Rows without a session id go to ``quarantine`` with the reason; a count
    per date of rows whose date differs from the day of their action time goes
    to ``date_mismatch``. Each load is a new version partitioned by date and
    every date reads from the newest load holding it, so reloading dates
    replaces just their rows and loading the same input again leaves the
    table unchanged.
    """
    use_utc(spark)
    out = _folder(spark, out_dir, "load_actions")
    raw = spark.read.schema(schemas.RAW_ACTIONS).parquet(tables.table_path(data_dir, tables.ACTIONS))
    write_version(sessionless_actions(raw), f"{out}/quarantine")
    clean = normalize_actions(raw)
    mismatched = (
        clean.where(F.col("date") != F.to_date("action_time"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    write_version(mismatched, f"{out}/date_mismatch")
    write_version(clean, f"{out}/actions", partition_by=["date"])
    return read_latest_partitions(spark, f"{out}/actions", "date", schemas.CLEAN_ACTIONS)


def _assert_unique(df: DataFrame, key: str) -> None:
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if repeated.limit(1).count() > 0:
        raise RuntimeError(f"the written table repeats {key}")


def load_users_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per user id; ids whose repeated rows disagree are quarantined."""
    out = _folder(spark, out_dir, "load_users")
    users = tables.scan_users(spark, data_dir)
    write_version(conflicting_rows(users, "user_id"), f"{out}/quarantine")
    write_version(single_version_rows(users, "user_id").select(*schemas.USERS.fieldNames()), f"{out}/users")
    written = read_latest(spark, f"{out}/users", schemas.USERS)
    _assert_unique(written, "user_id")
    return written


def load_products_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per product id with its status; conflicting ids quarantined."""
    out = _folder(spark, out_dir, "load_products")
    products = tables.read_products(spark, data_dir)
    write_version(conflicting_products(products), f"{out}/quarantine")
    write_version(
        loadable_products(products).select("product_id", "product_name", "extend_info", "product_status"),
        f"{out}/products",
    )
    written = read_latest(spark, f"{out}/products")
    _assert_unique(written, "product_id")
    return written


def publish_ad_clicks(
    spark: SparkSession, data_dir: str, target: KafkaTopic | TextFolder | None = None
) -> DataFrame:
    """Valid clicks re-encoded as message lines and published unkeyed.

    Returns the published lines when the target is a text folder.
    """
    use_utc(spark)
    messages = ads.distinct_messages(tables.read_ad_click_log(spark, data_dir))
    lines = ads.ad_lines(ads.parse_ad_clicks_with_millis(messages))
    target = target or TextFolder(f"{run_folder(spark, 'publish_ad_clicks')}/lines")
    publish_lines(lines, target)
    if isinstance(target, TextFolder):
        return spark.read.text(target.path)
    return lines

