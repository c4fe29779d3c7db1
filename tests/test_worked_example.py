"""The worked example: three kept sessions, their lengths, buckets,
categories and sample quotas, checked value by value."""

import datetime as dt

import pytest

from shoplens.params import TaskParams
from shoplens.plans import categories, sampling, sessions
from tests.handmade import EXAMPLE_ACTIONS, EXAMPLE_TASK, EXAMPLE_USERS, write_tables


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, user_visit_action=EXAMPLE_ACTIONS, user_info=EXAMPLE_USERS)


@pytest.fixture(scope="module")
def task():
    return TaskParams.from_json(EXAMPLE_TASK)


def test_kept_session_lengths(spark, folder, task):
    rows = sessions.filter_sessions_by_task(spark, folder, task).collect()
    got = {r.session_id: (r.visit_length, r.step_length) for r in rows}
    assert got == {"s1": (4, 5), "s2": (1800, 2), "s3": (0, 1)}


def test_unpadded_time_is_parsed(spark, folder, task):
    rows = {r.session_id: r for r in sessions.session_aggregates(spark, folder, task).collect()}
    assert rows["s1"].start_time == dt.datetime(2020, 1, 13, 2, 0, 6)


def test_keywords_and_clicks_are_exact_and_sorted(spark, folder, task):
    rows = {r.session_id: r for r in sessions.session_profiles(spark, folder, task).collect()}
    assert rows["s1"].search_keywords == ["Book", "MacBook"]
    assert rows["s1"].click_category_ids == [30, 51]
    assert rows["s2"].click_category_ids == []


def test_unknown_user_and_other_day_are_dropped(spark, folder, task):
    ids = {r.session_id for r in sessions.session_profiles(spark, folder, task).collect()}
    assert ids == {"s1", "s2", "s3", "s4"}


def test_session_count_and_histograms(spark, folder, task):
    assert sessions.session_count(spark, folder, task).collect()[0].session_count == 3
    visit = {r.bucket: r.session_count for r in sessions.visit_length_histogram(spark, folder, task).collect()}
    assert visit == {"4s_6s": 1, "10m_30m": 1}
    step = {r.bucket: r.session_count for r in sessions.step_length_histogram(spark, folder, task).collect()}
    assert step == {"1_3": 2, "4_6": 1}
    report = {(r.measure, r.bucket): r.session_count for r in sessions.session_length_report(spark, folder, task).collect()}
    assert report[("all", "session_count")] == 3
    assert sum(v for (m, _), v in report.items() if m == "step") == 3


def test_top_categories_split_lists(spark, folder, task):
    rows = categories.top_ten_categories(spark, folder, task).collect()
    got = [(r.rank, r.category_id, r.click_count, r.order_count, r.pay_count) for r in rows]
    assert got == [(1, 30, 2, 1, 0), (2, 7, 1, 1, 1), (3, 51, 1, 0, 0), (4, 99, 0, 0, 1)]


def test_rank_matches_top(spark, folder, task):
    ranked = [(r.rank, r.category_id) for r in categories.rank_categories(spark, folder, task).orderBy("rank").collect()]
    assert ranked == [(1, 30), (2, 7), (3, 51), (4, 99)]


def test_clicked_category_filter_ignores_orders(spark, folder):
    task = TaskParams.from_json(
        '{"startDate": "2020-01-13", "endDate": "2020-01-13", "startAge": 20, "endAge": 50, "categoryIds": "30"}'
    )
    ids = [r.session_id for r in sessions.filter_sessions_by_task(spark, folder, task).collect()]
    assert ids == ["s1"]


def test_quota_rounds_down(spark, folder, task):
    rows = sampling.hourly_sample_quota(spark, folder, task, budget=2).collect()
    got = {r.start_hour: (r.session_count, r.quota) for r in rows}
    assert got == {2: (2, 1), 3: (1, 0)}


def test_a_range_without_data_gives_empty_results(spark, folder):
    empty = TaskParams.from_json('{"startDate": "2019-01-01", "endDate": "2019-01-02", "startAge": 20, "endAge": 50}')
    assert sampling.hourly_sample_quota(spark, folder, empty).count() == 0
    assert sampling.stratified_session_sample(spark, folder, empty).count() == 0
    assert categories.rank_categories(spark, folder, empty).count() == 0
    assert categories.top_ten_categories(spark, folder, empty).count() == 0
    assert sessions.session_count(spark, folder, empty).collect()[0].session_count == 0
    report = sessions.session_length_report(spark, folder, empty).collect()
    assert [(r.measure, r.bucket, r.session_count) for r in report] == [("all", "session_count", 0)]
    assert sessions.visit_length_quantiles_approx(spark, folder, empty).count() == 0


def test_page_conversion_without_data(spark, folder):
    from shoplens.plans import pages

    empty = TaskParams.from_json('{"startDate": "2019-01-01", "endDate": "2019-01-02"}')
    got = [(r.step, r.pair_count, r.rate) for r in pages.page_conversion_rate(spark, folder, empty).collect()]
    assert got == [("1_2", 0, None), ("2_3", 0, None), ("3_4", 0, None)]
