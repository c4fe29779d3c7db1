"""Profiles kept up to date by day, and misspelt keywords, on made-up actions."""

import datetime as dt
import random
import tempfile

from shoplens.operators import spelling
from shoplens.plans import profile_updates
from shoplens.plans.base import clean_actions, task_or_default
from shoplens.plans.sessions import session_profiles
from tests.handmade import action, user, write_tables
from tests.support import normalized_rows


def test_days_add_up_and_count_once(spark):
    """A session over three days, a late row, a user known only later, and a day run twice."""
    days = [f"2020-01-{d}" for d in (13, 14, 15)]
    rows = [
        action("long", 2, "2020-01-13 23:59:00", date=days[0], keyword="b", click=3),
        action("long", 1, "2020-01-14 00:01:00", date=days[1], keyword="a", click=3),
        action("long", 1, "2020-01-13 23:58:00", date=days[2], click=1),
        action("late user", -1, "bad time", date=days[0]),
        action("late user", 2, "2020-01-15 01:00:00", date=days[2]),
        action("nobody", 9, "2020-01-15 01:00:00", date=days[2]),
    ]
    folder = write_tables(spark, user_visit_action=rows, user_info=[user(1, 20), user(2, 50)])
    base, whole = tempfile.mkdtemp(prefix="profiles-"), {"startDate": days[0], "endDate": days[2], "startAge": 20, "endAge": 50}
    task = task_or_default(str(whole).replace("'", '"'))
    changes = profile_updates.session_profiles_incremental(spark, folder, task, base).collect()
    found = sorted((r.date.day, r.session_id, r.user_id, r.visit_length, r.step_length, r.search_keywords, r.click_category_ids) for r in changes)
    assert found == [
        (13, "long", 2, 0, 1, ["b"], [3]),
        (14, "long", 1, 120, 2, ["a", "b"], [3]),
        (15, "late user", 2, 0, 2, [], []),
        (15, "long", 1, 180, 3, ["a", "b"], [1, 3]),
    ]
    expected = normalized_rows(session_profiles(spark, folder, task).collect())
    day = dt.date(2020, 1, 14)
    for _ in range(2):
        stored = profile_updates.stored_profiles(spark, folder, f"{base}/profiles")
        assert normalized_rows(stored.collect()) == expected
        profile_updates.add_day(spark, clean_actions(spark, folder, task.with_dates(day, day)), day, f"{base}/profiles")


def test_earlier_states_are_sifted_without_a_shuffle(spark):
    """All sessions of the day are found, with few others; only the day's bits move."""
    states = spark.range(20_000).selectExpr("concat('s', id) AS session_id")
    actions = spark.range(500).selectExpr("concat('s', id * 37) AS session_id")
    found = profile_updates.likely_touched(states, actions)
    sessions = {r.session_id for r in found.collect()}
    assert {f"s{n * 37}" for n in range(500)} <= sessions
    assert len(sessions) < 500 + 20_000 / 16
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(session_id" not in plan
    assert profile_updates.likely_touched(states, actions.where("false")).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspellings_equal_brute_force(spark):
    rng = random.Random(7)
    words = {"".join(rng.choices("aé🙂", k=rng.randint(1, 7))): rng.choice([1, 2, 9, 10, 25, 100, 100]) for _ in range(400)}
    keywords = spark.createDataFrame(list(words.items()), "search_keyword string, user_count long")
    expected = []
    for word, users in words.items():
        near = [(-n, edits(word, other), other) for other, n in words.items() if n >= 10 * users]
        near = [x for x in near if 1 <= x[1] <= 2 and 2 * x[1] < len(word)]
        if near:
            fewest, distance, other = min(near)
            expected.append((word, users, other, distance, -fewest))
    assert len(expected) > 50
    assert sorted(map(tuple, spelling.misspellings(keywords).collect())) == sorted(expected)


def test_keyword_users_are_counted_once(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (3, None), (None, "b")]
    actions = spark.createDataFrame(rows, "user_id long, search_keyword string")
    assert list(map(tuple, spelling.keyword_users(actions).collect())) == [("a", 2)]
