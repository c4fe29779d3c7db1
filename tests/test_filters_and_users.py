"""Task filters on, off and with NULL data; users that must be unique."""

import pytest

from shoplens.params import TaskError, TaskParams
from shoplens.plans import sessions
from tests.handmade import action, user, write_tables

DAY = '"startDate": "2020-01-13", "endDate": "2020-01-13"'


@pytest.fixture(scope="module")
def folder(spark):
    users = [
        user(1, 20, professional="teacher", city="Bobo", sex="female"),
        user(2, 35, professional="Teacher", city="Bolo ", sex="female "),
        user(3, 0, professional=None, city=None, sex=None),
        user(4, 44, professional="教师", city="Bolo", sex="Male"),
        user(4, 44, professional="教师", city="Bolo", sex="Male"),
        user(5, 30),
        user(5, 31),
    ]
    actions = [
        action("a", 1, "2020-01-13 01:00:00", keyword="laptop", click=17),
        action("b", 2, "2020-01-13 01:00:00", keyword="Laptop", orders="17"),
        action("c", 3, "2020-01-13 01:00:00", keyword="蓝牙耳机"),
        action("d", 4, "2020-01-13 01:00:00", keyword=" laptop", click=23),
        action("e", 5, "2020-01-13 01:00:00", click=17),
    ]
    return write_tables(spark, user_visit_action=actions, user_info=users)


def kept(spark, folder, extra=""):
    task = TaskParams.from_json("{" + DAY + extra + "}")
    return sorted(r.session_id for r in sessions.filter_sessions_by_task(spark, folder, task).collect())


def test_all_off_keeps_every_unique_user(spark, folder):
    assert kept(spark, folder) == ["a", "b", "c", "d"]


def test_one_age_bound_is_off(spark, folder):
    assert kept(spark, folder, ', "startAge": 30') == ["a", "b", "c", "d"]
    assert kept(spark, folder, ', "startAge": 30, "endAge": ""') == ["a", "b", "c", "d"]


def test_age_range_and_unknown_age(spark, folder):
    assert kept(spark, folder, ', "startAge": 0, "endAge": 20') == ["a", "c"]
    assert kept(spark, folder, ', "startAge": 21, "endAge": 50') == ["b", "d"]


def test_text_filters_are_exact(spark, folder):
    assert kept(spark, folder, ', "professionals": "teacher,教师"') == ["a", "d"]
    assert kept(spark, folder, ', "cities": "Bolo"') == ["d"]
    assert kept(spark, folder, ', "sex": "female"') == ["a"]
    assert kept(spark, folder, ', "sex": "Male"') == ["d"]


def test_null_value_fails_an_active_filter(spark, folder):
    assert "c" not in kept(spark, folder, ', "cities": "Bobo,Bolo"')
    assert "c" not in kept(spark, folder, ', "professionals": "teacher"')


def test_keyword_and_category_filters(spark, folder):
    assert kept(spark, folder, ', "keywords": "laptop,蓝牙耳机"') == ["a", "c"]
    assert kept(spark, folder, ', "categoryIds": "17,23"') == ["a", "d"]


def test_filters_combine(spark, folder):
    assert kept(spark, folder, ', "categoryIds": "17,23", "sex": "female"') == ["a"]


@pytest.mark.parametrize(
    "text",
    [
        '{"endDate": "2020-01-13"}',
        '{"startDate": "2020-01-13"}',
        '{"startDate": "2020-1-13", "endDate": "2020-01-13"}',
        '{"startDate": "2020-02-30", "endDate": "2020-03-01"}',
        '{"startDate": "2020-01-14", "endDate": "2020-01-13"}',
        '{"startDate": "2020-01-13", "endDate": "2020-01-13", "startAge": "x"}',
        '{"startDate": "2020-01-13", "endDate": "2020-01-13", "categoryIds": "1,a"}',
        "not json",
    ],
)
def test_bad_tasks_fail(text):
    with pytest.raises(TaskError):
        TaskParams.from_json(text)


def test_conflicting_users_are_dropped_and_copies_count_once(spark, folder):
    ids = sorted(r.user_id for r in sessions.session_profiles(
        spark, folder, TaskParams.from_json("{" + DAY + "}")).collect())
    assert ids == [1, 2, 3, 4]
