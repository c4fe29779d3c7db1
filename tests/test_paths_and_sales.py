"""As-of joins, page flows and baskets against plain searches, with keys that
spread over many partitions."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from shoplens.operators.asof import latest_before
from shoplens.operators.baskets import bought_together
from shoplens.operators.flows import page_flow_sessions
from shoplens.operators.trends import active_users
from shoplens.params import TaskError
from shoplens.plans import pages

START = dt.datetime(2024, 1, 1)


def second(n):
    return START + dt.timedelta(seconds=n)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_latest_fact_is_found_across_partitions(spark, partitions):
    rng = random.Random(partitions)
    # Key 1 holds most rows; key 2 has its only fact long before its moments.
    facts = [(rng.choice([1, 1, 1, 3, 4]), second(rng.randrange(400)), rng.randrange(9)) for _ in range(150)]
    facts += [(2, second(0), 7), (None, second(0), 1), (5, None, 1)]
    moments = [(rng.choice([1, 1, 1, 3, 4, 6]), second(rng.randrange(400)), n) for n in range(200)]
    moments += [(2, second(n), 1000 + n) for n in range(100)] + [(None, second(5), 2000), (5, second(5), 2001)]
    found = latest_before(
        spark.createDataFrame(moments, "key long, at timestamp, id int"),
        spark.createDataFrame(facts, "key long, at timestamp, fact long"),
        partitions,
    )
    got = {r.id: (r.fact_at, r.fact) for r in found.collect()}
    assert len(got) == len(moments)
    for key, at, n in moments:
        before = [(t, -fact) for k, t, fact in facts if k == key and t is not None and t <= at and key is not None]
        best = max(before, default=None)
        assert got[n] == ((best[0], -best[1]) if best else (None, None)), (key, at)


def plain_flow(rows, flow):
    """Start and end of the first passage through ``flow``."""
    rows, done = sorted(rows), 0
    for at, page in rows:
        if page == flow[done]:
            done += 1
            if done == len(flow):
                return min(t for t, p in rows if p == flow[0]), at
    return None


@pytest.mark.parametrize("flow", [(1, 2, 3, 4), (2, 2, 1), (1, 2, 1, 2), (3, 3)])
def test_flows_are_followed_across_slices(spark, flow):
    rng = random.Random(len(flow))
    sizes = {"long": 300, **{f"s{n}": rng.randrange(12) for n in range(40)}}
    rows = [(s, second(rng.randrange(60 if s == "long" else 9)), rng.choice([1, 2, 3, 4, 5, None])) for s, n in sizes.items() for _ in range(n)]
    rows = [r for r in rows if r[0] != "long" or r[2] != flow[-1] or r[1] > second(50)] + [("no time", None, 1)]
    frame = spark.createDataFrame(rows, "session_id string, action_time timestamp, page_id long")
    expected = {s: plain_flow([(t, p) for x, t, p in rows if x == s and p and t], flow) for s in sizes}
    for partitions, slice_rows in ((1, 4096), (9, 3)):
        found = page_flow_sessions(frame, flow, partitions, slice_rows).collect()
        assert {r.session_id: (r.start_time, r.end_time) for r in found} == {s: v for s, v in expected.items() if v}
        assert all(r.flow_seconds == (r.end_time - r.start_time).total_seconds() for r in found)


def test_a_flow_needs_two_pages(spark, data_root):
    for flow in ("1", "", "1,x"):
        with pytest.raises(TaskError):
            pages.page_flow_sessions(spark, f"{data_root}/sf0.001", flow=flow)


def test_pairs_equal_plain_counting(spark):
    rng = random.Random(1)
    baskets = [[rng.randrange(12) for _ in range(rng.randrange(8))] for _ in range(60)] + [list(range(30)), [5, 5], None]
    frame = spark.createDataFrame([(b,) for b in baskets], "pay_product_ids array<long>")
    sets = [set(b) for b in baskets if b]
    sold = Counter(i for s in sets for i in s)
    pairs = Counter(pair for s in sets for pair in itertools.combinations(sorted(s), 2))
    for chunk in (200, 4):
        found = {(r.product_id, r.other_product_id): (r.payment_count, r.lift) for r in bought_together(frame, chunk).collect()}
        assert {k: v[0] for k, v in found.items()} == pairs
        assert all(abs(v[1] - pairs[a, b] * len(sets) / sold[a] / sold[b]) < 1e-12 for (a, b), v in found.items())


def test_a_basket_of_many_products_is_counted(spark):
    frame = spark.createDataFrame([(list(range(3000)),)], "pay_product_ids array<long>")
    assert bought_together(frame).count() == 3000 * 2999 // 2


def test_active_users_over_sliding_periods(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rng = random.Random(3)
    seen = {(rng.randrange(8), rng.randrange(-29, 40)) for _ in range(40)}
    rows = [(u, day(n)) for u, n in seen] + [(None, day(3)), (1, None)]
    found = active_users(spark.createDataFrame(rows, "user_id long, date date"), day(0), day(39)).collect()
    for n, r in enumerate(sorted(found)):
        counts = [len({u for u, d in seen if n - length < d <= n}) for length in (1, 7, 30)]
        assert tuple(r) == (day(n), *counts, counts[0] / counts[2] if counts[2] else None)
