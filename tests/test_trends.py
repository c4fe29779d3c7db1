"""Keyword, retention, city and funnel queries on made-up actions, with the
expected rows written out by hand."""

import datetime as dt

from shoplens.operators import quality_report
from shoplens.plans import trends
from tests.handmade import action, write_tables

DAY, NEXT = "2020-01-13", "2020-01-14"
TASK = '{"startDate": "2020-01-13", "endDate": "2020-01-14", "startAge": 20, "endAge": 50}'


def test_top_keywords_count_users_before_searches(spark):
    rows = [action("s", user, f"{DAY} 01:00:00", keyword=word) for user, word in [
        (1, "b"), (1, "b"), (1, "b"), (1, "a"), (2, "a"), (-1, "c"), (3, "B")]]
    found = trends.daily_top_keywords(spark, write_tables(spark, user_visit_action=rows), TASK).collect()
    assert sorted((r.rank, r.search_keyword, r.user_count, r.search_count) for r in found) == [
        (1, "a", 2, 2), (2, "b", 1, 3), (3, "B", 1, 1), (4, "c", 0, 1)]


def test_quality_report_deals_rows_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(quality_report, "ROWS_PER_TASK", 3)
    rows = [action("s", 1, f"{DAY} 01:00:00", page=page) for page in (1, 1, 1, 2, 2, 3, 4)] + [action("", 1, "bad time", date=NEXT)] * 2
    found = trends.action_quality_report_job(spark, write_tables(spark, user_visit_action=rows, user_info=[], product_info=[]))
    assert "4), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.date, r.row_count, r.repeated_rows, r.no_session_rows) for r in found.collect()) == [(DAY, 7, 3, 0), (NEXT, 2, 1, 2)]


def test_retention_follows_each_cohort(spark):
    rows = [action("s", user, f"{day} 01:00:00", date=day) for user, day in [
        (1, DAY), (1, DAY), (2, DAY), (1, NEXT), (3, NEXT), (-1, NEXT)]]
    found = trends.user_retention_job(spark, write_tables(spark, user_visit_action=rows), TASK).collect()
    assert sorted(map(tuple, found)) == [
        (dt.date(2020, 1, 13), 0, 2, 1.0), (dt.date(2020, 1, 13), 1, 1, 0.5), (dt.date(2020, 1, 14), 0, 1, 1.0)]


def test_city_products_keep_their_rank_when_not_loaded(spark):
    rows = [action("s", 1, "bad time", click_product=p, city=7) for p in (5, 5, 4, 3, 2)]
    folder = write_tables(spark, user_visit_action=rows, product_info=[(3, "tea", '{"product_status": 1}')])
    found = trends.city_top_products_job(spark, folder, TASK).collect()
    assert sorted(map(tuple, found)) == [(7, 1, 5, 2, None, None), (7, 2, 2, 1, None, None), (7, 3, 3, 1, "tea", 1)]


def test_funnel_needs_its_steps_in_order(spark):
    rows = [
        action("all at once", 1, f"{DAY} 01:00:00", click=1, orders="1,1", pays="1"),
        action("order first", 1, f"{DAY} 01:00:00", orders="1"),
        action("order first", 1, f"{DAY} 01:00:01", click=1, pays="1"),
        action("late order", 1, f"{DAY} 01:00:00", orders="1", pays="1"),
        action("late order", 1, f"{DAY} 01:00:01", click=1, pays="1"),
        action("late order", 1, f"{DAY} 01:00:02", orders="1"),
        action("click only", 1, f"{DAY} 01:00:00", click=2),
        action("no click", 1, f"{DAY} 01:00:00", orders="3", pays="3"),
    ]
    found = trends.category_funnel_job(spark, write_tables(spark, user_visit_action=rows), TASK).collect()
    assert sorted(map(tuple, found)) == [(1, 3, 2, 1, 2 / 3, 0.5), (2, 1, 0, 0, 0.0, None)]
