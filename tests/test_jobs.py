"""Jobs: parameter validation, written tables, idempotent reloads and the
append and replace behaviour of result tables."""

import tempfile

import pytest
from pyspark.sql import DataFrameWriter

from shoplens.params import TaskError
from shoplens.plans import jobs
from shoplens.sources.catalog import append_catalog_table
from shoplens.sources.versions import read_latest, write_version
from tests.handmade import EXAMPLE_ACTIONS, EXAMPLE_TASK, EXAMPLE_USERS, action, user, write_tables


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, user_visit_action=EXAMPLE_ACTIONS, user_info=EXAMPLE_USERS)


@pytest.mark.parametrize(
    "task",
    ['{"endDate": "2020-01-13"}', '{"startDate": "2020-01-13", "endDate": "2020-01-12"}',
     '{"startDate": "13/01/2020", "endDate": "2020-01-13"}'],
)
def test_session_stat_job_rejects_bad_tasks(spark, folder, task):
    with pytest.raises(TaskError):
        jobs.session_stat_job(spark, folder, task, show=False)


def test_page_flow_must_have_two_integer_pages(spark, folder):
    for flow in ["1", "1,a", ""]:
        with pytest.raises(TaskError):
            jobs.page_conversion_job(spark, folder, EXAMPLE_TASK, flow=flow)


def test_load_actions_is_idempotent_and_quarantines(spark):
    raw = [action("s1", 1, "2020-01-13 01:00:00"), action("s1", 1, "2020-01-13 01:00:00"),
           action(None, 1, "2020-01-13 01:00:00"), action("", 2, "2020-01-13 01:00:00"),
           action("s2", 2, "2020-01-13 23:59:00", date="2020-01-14")]
    folder = write_tables(spark, user_visit_action=raw)
    out = tempfile.mkdtemp(prefix="load-actions-")
    first = jobs.load_actions_job(spark, folder, out).count()
    again = jobs.load_actions_job(spark, folder, out).count()
    assert first == again == 3
    reasons = sorted(r.reason for r in read_latest(spark, f"{out}/quarantine").collect())
    assert reasons == ["empty session_id", "null session_id"]
    mismatched = read_latest(spark, f"{out}/date_mismatch").collect()
    assert [(str(r.date), r.rows) for r in mismatched] == [("2020-01-14", 1)]


def test_partitions_are_written_side_by_side(spark, monkeypatch):
    """Rows go to the files of their partitions as they come, not sorted first."""
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    save = DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "save", lambda *args: (seen.append(int(spark.conf.get(name))), save(*args)))
    before, base = spark.conf.get(name), tempfile.mkdtemp(prefix="partitions-")
    rows = spark.range(0, 1000, 1, 2).selectExpr("id", "id % 100 AS part")
    path = write_version(rows, base, partition_by=["part"])
    assert seen[0] > 1 and spark.conf.get(name) == before
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(n, n % 100) for n in range(1000)]


def test_load_users_quarantines_conflicts(spark):
    folder = write_tables(spark, user_info=[user(1, 20), user(1, 20), user(2, 30), user(2, 31, city="Lodar")])
    out = tempfile.mkdtemp(prefix="load-users-")
    loaded = jobs.load_users_job(spark, folder, out).collect()
    assert [r.user_id for r in loaded] == [1]
    assert sorted(r.age for r in read_latest(spark, f"{out}/quarantine").collect()) == [30, 31]


def test_catalog_append_creates_then_appends(spark):
    name = "handmade_actions_append"
    path = tempfile.mkdtemp(prefix="catalog-") + "/t"
    df = spark.createDataFrame([("2020-01-13", 1), ("2020-01-14", 2)], "date string, n int")
    append_catalog_table(df, name, ["date"], path)
    append_catalog_table(df, name, ["date"], path)
    assert spark.table(name).count() == 4
    spark.sql(f"DROP TABLE {name}")


def test_profile_export_writes_one_line_per_session(spark, folder):
    out = tempfile.mkdtemp(prefix="export-")
    task = '{"startDate": "2020-01-13", "endDate": "2020-01-13"}'
    rows = jobs.profile_export_job(spark, folder, task, out).collect()
    assert sorted(r.session_id for r in rows) == ["s1", "s2", "s3", "s4"]
    assert read_latest(spark, out, fmt="text").count() == 4


def test_exported_records_keep_line_breaks_on_one_line(spark):
    word = "a\nb\r\nc\\x0A\\"
    data = write_tables(
        spark, user_visit_action=[action("s1", 1, "2020-01-13 01:00:00", keyword=word)], user_info=[user(1, 20)])
    out = tempfile.mkdtemp(prefix="export-")
    rows = jobs.profile_export_job(spark, data, EXAMPLE_TASK, out).collect()
    assert [r.session_id for r in rows] == ["s1"] and f"|searchwords={word}|" in rows[0].record
    assert read_latest(spark, out, fmt="text").count() == 1


def test_reloading_some_dates_replaces_only_those(spark):
    first = write_tables(spark, user_visit_action=[
        action("s1", 1, "2020-01-13 01:00:00"), action("s2", 1, "2020-01-14 01:00:00", date="2020-01-14")])
    second = write_tables(spark, user_visit_action=[
        action("s3", 1, "2020-01-14 02:00:00", date="2020-01-14"), action("s4", 1, "2020-01-14 03:00:00", date="2020-01-14")])
    out = tempfile.mkdtemp(prefix="reload-")
    jobs.load_actions_job(spark, first, out)
    rows = jobs.load_actions_job(spark, second, out).collect()
    assert sorted(r.session_id for r in rows) == ["s1", "s3", "s4"]
