"""The operators that spread one logical group over many tasks give exactly
the brute-force answer: global ranks, page pairs across range-partition
edges, and stratified samples of the exact size."""

import random
from collections import Counter

from pyspark.sql import functions as F

from shoplens.operators.pages import page_conversion_rate, page_pairs
from shoplens.operators.ranking import global_rank
from shoplens.operators.sampling import hourly_quota, sessions_per_hour, stratified_sample


def test_global_rank_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 5), rng.randint(0, 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, a int, b int").repartition(13)
    order = [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()]
    got = {r.id: r.rank for r in global_rank(df, order, partitions=9).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


def _brute_pairs(rows):
    by_session = {}
    for session, time, page in rows:
        by_session.setdefault(session, []).append((time, page))
    pairs = Counter()
    views = Counter()
    for events in by_session.values():
        events.sort()
        for _, page in events:
            views[page] += 1
        for (_, a), (_, b) in zip(events, events[1:]):
            pairs[(a, b)] += 1
    return pairs, views


def _actions(spark, rows):
    return spark.createDataFrame(
        [(s, t, p) for s, t, p in rows], "session_id string, action_time timestamp, page_id bigint"
    )


def _timestamps(n, rng):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    return [base + dt.timedelta(seconds=rng.randint(0, 300)) for _ in range(n)]


def test_page_pairs_match_brute_force_with_a_hot_session(spark):
    rng = random.Random(3)
    rows = []
    # One long session with many repeated (time, page) rows, plus short ones.
    for t in _timestamps(3000, rng):
        rows.append(("hot", t, rng.randint(1, 4)))
    for s in range(200):
        for t in _timestamps(rng.randint(1, 6), rng):
            rows.append((f"s{s}", t, rng.randint(1, 4)))
    rows += rows[:50]  # exact repeats
    pairs_df = page_pairs(_actions(spark, rows), partitions=7)
    got_pairs, got_views = Counter(), Counter()
    for r in pairs_df.collect():
        if r.from_page is None:
            got_views[r.to_page] += r.pairs
        else:
            got_pairs[(r.from_page, r.to_page)] += r.pairs
    pairs, views = _brute_pairs(rows)
    assert got_pairs == pairs
    assert got_views == views


def test_page_conversion_rates(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    s = dt.timedelta(seconds=1)
    rows = [
        ("a", t, 1), ("a", t + s, 2), ("a", t + 2 * s, 3),
        ("b", t, 1), ("b", t + s, 2),
        ("c", t, 1), ("c", t, 1),
        ("d", t, 2), ("d", t + s, 3),
    ]
    got = {r.step: (r.pair_count, r.rate) for r in page_conversion_rate(_actions(spark, rows), (1, 2, 3, 4)).collect()}
    assert got["1_2"] == (2, 0.5)
    assert got["2_3"] == (2, 1.0)
    assert got["3_4"] == (0, 0.0)


def _sessions(spark, n, hours, seed):
    import datetime as dt

    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        day = rng.randint(0, 2)
        hour = rng.choice(hours)
        rows.append((f"{i:08x}", base + dt.timedelta(days=day, hours=hour, minutes=rng.randint(0, 59))))
    return spark.createDataFrame(rows, "session_id string, start_time timestamp")


def _per_stratum(rows):
    return Counter((r.start_time.date(), r.start_time.hour) for r in rows)


def test_sample_is_exact_per_hour_and_repeatable(spark):
    sessions = _sessions(spark, 3000, [1, 2, 3, 8, 20], seed=1)
    quotas = hourly_quota(sessions_per_hour(sessions), 300)
    expected = {(r.start_date, r.start_hour): r.quota for r in quotas.collect() if r.quota > 0}
    first = stratified_sample(sessions, quotas, seed=5).collect()
    assert _per_stratum(first) == Counter(expected)
    again = stratified_sample(sessions.repartition(11), quotas, seed=5).collect()
    assert {r.session_id for r in again} == {r.session_id for r in first}
    other = stratified_sample(sessions, quotas, seed=6).collect()
    assert {r.session_id for r in other} != {r.session_id for r in first}


def test_sample_stays_exact_when_candidates_fall_short(spark):
    sessions = _sessions(spark, 2000, [0, 5], seed=2)
    quotas = hourly_quota(sessions_per_hour(sessions), 900)
    expected = {(r.start_date, r.start_hour): r.quota for r in quotas.collect() if r.quota > 0}
    picked = stratified_sample(sessions, quotas, seed=9, margin=0.0).collect()
    assert _per_stratum(picked) == Counter(expected)
    assert len({r.session_id for r in picked}) == len(picked)


def test_quota_arithmetic_is_exact(spark):
    import datetime as dt

    rows = [(dt.date(2024, 1, 1), 1, 29), (dt.date(2024, 1, 1), 2, 71)]
    per_hour = spark.createDataFrame(rows, "start_date date, start_hour int, session_count bigint")
    got = {r.start_hour: r.quota for r in hourly_quota(per_hour, 100).collect()}
    assert got == {1: 29, 2: 71}


def test_split_semi_join_equals_the_plain_semi_join(spark):
    from shoplens.operators.joins import split_semi_join

    rng = random.Random(5)
    rows = [("hot", i % 7, rng.randint(0, 3)) for i in range(2000)]
    rows += [(f"s{i % 50}", i % 5, 1) for i in range(400)]
    rows += rows[:30]  # exact repeats
    big = spark.createDataFrame(rows, "session_id string, a int, b int").repartition(6)
    counts = {}
    for s, _, _ in rows:
        counts[s] = counts.get(s, 0) + 1
    kept_ids = ["hot"] + [f"s{i}" for i in range(0, 50, 2)]
    keys = spark.createDataFrame([(k, counts[k]) for k in kept_ids], "session_id string, n bigint")
    expected = sorted(r for r in rows if r[0] in set(kept_ids))
    for bound in (100, 10**9):
        got = sorted(tuple(r) for r in split_semi_join(big, keys, "session_id", "n", rows_per_task=bound).collect())
        assert got == expected


def test_top_sessions_per_category_match_sorting(spark):
    from shoplens.operators.categories import top_sessions_per_category

    rng = random.Random(8)
    rows = []
    for s in range(600):
        for c in rng.sample(range(6), rng.randint(1, 3)):
            # Category 0 is clicked by almost every session; counts tie often.
            rows.append((f"s{s:04d}", c, rng.randint(0, 4), 0, 0))
        if s % 2:
            rows.append((f"s{s:04d}", 0, rng.randint(1, 3), 0, 0))
    dedup = {}
    for s, c, n, o, p in rows:
        dedup[(s, c)] = (s, c, n, o, p)
    rows = list(dedup.values())
    per_session = spark.createDataFrame(
        rows, "session_id string, category_id bigint, click_count bigint, order_count bigint, pay_count bigint"
    ).repartition(7)
    wanted = spark.createDataFrame([(0,), (2,), (5,)], "category_id bigint")
    got = sorted(tuple(r) for r in top_sessions_per_category(per_session, wanted, 10).collect())
    expected = []
    for c in (0, 2, 5):
        clicked = sorted((-n, s) for s, cat, n, _, _ in rows if cat == c and n > 0)[:10]
        expected += [(c, i + 1, s, -neg) for i, (neg, s) in enumerate(clicked)]
    assert got == sorted(expected)


def test_quota_splits_the_budget_per_day_then_per_hour(spark):
    import datetime as dt

    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [(d1, 3, 3), (d1, 4, 7), (d2, 9, 2)]
    per_hour = spark.createDataFrame(rows, "start_date date, start_hour int, session_count bigint")
    got = {(r.start_date, r.start_hour): r.quota for r in hourly_quota(per_hour, 10).collect()}
    # 10 div 2 days = 5 a day; day one: 3*5 div 10 = 1 and 7*5 div 10 = 3;
    # day two: min(2, 2*5 div 2) = 2.
    assert got == {(d1, 3): 1, (d1, 4): 3, (d2, 9): 2}
    assert all(r.quota == 0 for r in hourly_quota(per_hour, 1).collect())
