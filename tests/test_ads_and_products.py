"""Ad-click message parsing, quarantine, blacklist screening, daily counts,
epoch conversion, and product statuses."""

import datetime as dt

from shoplens.plans import ads, categories, jobs
from tests.handmade import write_tables

T0 = dt.datetime(2020, 1, 3, 10, 0, 0)

# Made-up ad-click messages, including malformed ones, for the test.
LOG = [
    (0, 0, T0, "1578045452000 1 101 7 3"),
    (0, 0, T0, "1578045452000 1 101 7 3"),
    (0, 1, T0, "1578045452000 1 101 7 3"),
    (0, 2, T0, " 1578045453999 2 201 8 3  "),
    (0, 3, T0, "1578045452000  1 101 7 3"),
    (0, 4, T0, "1578045452000 1 101 7"),
    (0, 5, T0, "1578045452000 1 101 7 3 9"),
    (0, 6, T0, "1578045452000,1,101,7,3"),
    (0, 7, T0, "1578045452000 1 101 -7 3"),
    (0, 8, T0, "1578045452000 1 1a1 7 3"),
    (0, 9, T0, ""),
    (0, 10, T0, "   "),
    (0, 11, T0, None),
    (0, 12, T0, "1578045452000 99999999999 101 7 3"),
    (1, 0, T0, "1578009600000 3 301 9 4"),
    (1, 1, T0, "1578096000000 3 301 9 4"),
]


def _folder(spark):
    return write_tables(spark, ad_click_log=LOG, ad_blacklist=[(8,), (8,), (None,)])


def test_parse_and_quarantine_cover_every_message(spark):
    folder = _folder(spark)
    valid = {(r.kafka_partition, r.kafka_offset) for r in ads.stream_parse_ad_clicks(spark, folder).collect()}
    bad = {(r.kafka_partition, r.kafka_offset): r for r in ads.malformed_ad_messages(spark, folder).collect()}
    assert valid == {(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)}
    assert set(bad) == {(0, o) for o in range(3, 13)}
    assert bad[(0, 11)].value is None and bad[(0, 11)].reason
    assert all(r.reason for r in bad.values())


def test_click_fields(spark):
    rows = {(r.kafka_partition, r.kafka_offset): r for r in ads.stream_parse_ad_clicks(spark, _folder(spark)).collect()}
    r = rows[(0, 2)]
    assert (r.province, r.city, r.user_id, r.ad_id) == (2, 201, 8, 3)
    assert r.event_time == dt.datetime(2020, 1, 3, 9, 57, 33, 999000)


def test_blacklist_drops_listed_users_only(spark):
    users = sorted(r.user_id for r in ads.stream_blacklist_filter(spark, _folder(spark)).collect())
    assert users == [7, 7, 9, 9]


def test_daily_clicks_use_event_date(spark):
    got = {(r.date, r.user_id, r.ad_id): r.click_count for r in ads.ad_user_daily_clicks(spark, _folder(spark)).collect()}
    assert got == {
        (dt.date(2020, 1, 3), 7, 3): 2,
        (dt.date(2020, 1, 3), 8, 3): 1,
        (dt.date(2020, 1, 3), 9, 4): 1,
        (dt.date(2020, 1, 4), 9, 4): 1,
    }


def test_reach_is_close(spark):
    got = {(r.date, r.ad_id): r.users_approx for r in ads.ad_daily_reach_approx(spark, _folder(spark)).collect()}
    assert got == {(dt.date(2020, 1, 3), 3): 2, (dt.date(2020, 1, 3), 4): 1, (dt.date(2020, 1, 4), 4): 1}


def test_epoch_round_trip(spark):
    rows = {(r.kafka_partition, r.kafka_offset): r for r in ads.convert_epoch_times(spark, _folder(spark)).collect()}
    assert rows[(0, 0)].event_text == "2020-01-03 09:57:32"
    assert rows[(0, 0)].back_millis == 1578045452000
    assert rows[(0, 2)].back_millis == 1578045453000


def test_published_lines_parse_back(spark):
    folder = _folder(spark)
    lines = sorted(r.value for r in jobs.publish_ad_clicks(spark, folder).collect())
    assert "1578045453999 2 201 8 3" in lines
    assert len(lines) == 5


def test_jdbc_read_blacklist_is_distinct(spark):
    assert [r.user_id for r in ads.jdbc_read_blacklist(spark, _folder(spark)).collect()] == [8]


def test_product_status(spark):
    # Made-up product rows covering every form of the extension text.
    products = [
        (1, "a", '{"product_status": 1}'), (2, "b", '{"product_status": "1"}'), (3, "c", '{"product_status": 1.0}'),
        (4, "d", '{"product_status": 2}'), (5, "e", '{"product_status": null}'), (6, "f", "{}"), (7, "g", "null"),
        (8, "h", ""), (9, "i", None), (10, "j", "not json"), (11, "k", '{"product_status": 0, "x": 1}'),
        (12, "l", '{"product_status": 1}'), (12, "l", '{"product_status": 1}'), (13, "m", '{"product_status": 1}'),
        (13, "m2", '{"product_status": 1}'),
    ]
    folder = write_tables(spark, product_info=products)
    got = {r.product_id: r.product_status for r in categories.product_status(spark, folder).collect()}
    assert got == {1: 1, 2: None, 3: None, 4: 2, 5: None, 6: None, 7: None, 8: None, 9: None, 10: None,
                   11: 0, 12: 1, 13: 1}
    loaded = {r.product_id for r in jobs.load_products_job(spark, folder).collect()}
    assert 12 in loaded and 13 not in loaded


def test_blacklist_candidates(spark):
    day = dt.datetime(2020, 1, 3, 1, 0, 0)
    base = 1578013200000
    # Made-up clicks: user 5 clicks ad 1 three times in a day, user 6 twice, user 8 (listed) three times.
    log = [(0, i, day, f"{base + i} 1 101 5 1") for i in range(3)]
    log += [(1, i, day, f"{base + i} 1 101 6 1") for i in range(2)]
    log += [(2, i, day, f"{base + i} 1 101 8 2") for i in range(3)]
    folder = write_tables(spark, ad_click_log=log, ad_blacklist=[(8,), (None,)])
    got = {r.user_id: (r.offending_days, r.max_daily_clicks, r.already_listed)
           for r in ads.ad_blacklist_candidates(spark, folder, threshold=2).collect()}
    assert got == {5: (1, 3, False), 8: (1, 3, True)}
