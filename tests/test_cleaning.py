"""Cleaning of raw actions: markers to NULL, strict times, id lists."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.functions.buckets import STEP_LENGTH_BUCKETS, VISIT_LENGTH_BUCKETS, bucket_of
from shoplens.functions.lists import parse_id_list
from shoplens.functions.times import parse_action_time
from shoplens.plans import sessions
from tests.handmade import action, write_tables


def test_id_lists(spark):
    cases = [
        ("1,2,", [1, 2]), (",4", [4]), ("", []), ("1,x", [1]), ("3,x", [3]), ("5,5", [5, 5]),
        (" 3 ", [3]), ("1,,2", [1, 2]), ("7, ,8", [7, 8]), ("99999999999999999999,6", [6]), (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.a for r in df.select(parse_id_list(F.col("s")).alias("a")).collect()]
    assert got == [e for _, e in cases]


def test_action_times(spark):
    cases = [
        ("2020-01-13 2:0:6", dt.datetime(2020, 1, 13, 2, 0, 6)),
        ("2020-01-13 02:00:06", dt.datetime(2020, 1, 13, 2, 0, 6)),
        ("2020-01-13 25:00:06", None),
        ("2020-02-30 10:00:00", None),
        ("2020-01-13T02:00:06", None),
        ("2020/01/13 02:00:06", None),
        ("junk", None),
        ("", None),
        (" 2020-01-13 2:0:6", None),
        ("2020-01-13 2:0:60", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.t for r in df.select(parse_action_time(F.col("s")).alias("t")).collect()]
    assert got == [e for _, e in cases]


def test_normalize_actions_rows(spark):
    folder = write_tables(
        spark,
        user_visit_action=[
            action("s1", -1, "2020-01-13 1:2:3", page=-1, keyword="", click=-1, city=-1, orders="1,x,"),
            action(None, 5, "2020-01-13 1:2:3"),
            action("", 5, "2020-01-13 1:2:3"),
            action("s2", 6, "bad", keyword=" ", pays=",2,2"),
        ],
    )
    rows = sorted(sessions.normalize_actions(spark, folder).collect(), key=lambda r: r.session_id)
    assert [r.session_id for r in rows] == ["s1", "s2"]
    first, second = rows
    assert (first.user_id, first.page_id, first.click_category_id, first.city_id) == (None, None, None, None)
    assert first.search_keyword is None
    assert first.order_category_ids == [1]
    assert first.date == dt.date(2020, 1, 13)
    assert second.action_time is None
    assert second.search_keyword == " "
    assert second.pay_category_ids == [2, 2]


def test_padded_times(spark):
    folder = write_tables(
        spark, user_visit_action=[action("s", 1, "2020-01-05 7:3:9"), action("s", 1, "2020-01-13 25:00:06")]
    )
    got = sorted((r.action_time, r.action_time_padded) for r in sessions.normalize_action_times(spark, folder).collect())
    assert got == [("2020-01-05 7:3:9", "2020-01-05 07:03:09"), ("2020-01-13 25:00:06", None)]


def test_bucket_edges(spark):
    visits = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801, None]
    expected = [None, "1s_3s", "1s_3s", "4s_6s", "4s_6s", "7s_9s", "7s_9s", "10s_30s", "10s_30s",
                "30s_60s", "30s_60s", "1m_3m", "1m_3m", "3m_10m", "3m_10m", "10m_30m", "10m_30m", "30m", None]
    df = spark.createDataFrame([(v,) for v in visits], "v bigint")
    got = [r.b for r in df.select(bucket_of(F.col("v"), VISIT_LENGTH_BUCKETS).alias("b")).collect()]
    assert got == expected
    steps = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    expected = ["1_3", "1_3", "4_6", "4_6", "7_9", "7_9", "10_30", "10_30", "30_60", "30_60", "60"]
    df = spark.createDataFrame([(v,) for v in steps], "v bigint")
    got = [r.b for r in df.select(bucket_of(F.col("v"), STEP_LENGTH_BUCKETS).alias("b")).collect()]
    assert got == expected
