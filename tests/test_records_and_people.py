"""Key=value records both ways, field rewrites, and person grouping."""

import datetime as dt

from shoplens.plans import records
from tests.handmade import write_tables

# Made-up profile records for the test.
RECORDS = [
    (1, "sessionid=abc|searchwords=a,b|clickCategoryIds=1,x,2|visitLength=10|stepLength=3|"
        "startTime=2020-01-13 02:00:06|age=30|professional=eng|sex=male|city=Bobo"),
    (2, "sessionid=|searchwords=|sessionid=def|visitLength=1x|age=3.5|startTime=2020-01-13 2:0:6|city=a=b|"),
    (3, "sex=female|sex=other|city=Bolo"),
    (4, ""),
    (5, None),
    (6, "searchwords=,|clickCategoryIds=|stepLength=-4"),
]


def test_decode(spark):
    folder = write_tables(spark, profile_records=RECORDS)
    rows = {r.record_id: r for r in records.decode_kv_records(spark, folder).collect()}
    r1 = rows[1]
    assert (r1.session_id, r1.search_keywords, r1.click_category_ids) == ("abc", ["a", "b"], [1, 2])
    assert (r1.visit_length, r1.step_length, r1.age) == (10, 3, 30)
    assert r1.start_time == dt.datetime(2020, 1, 13, 2, 0, 6)
    r2 = rows[2]
    assert r2.session_id == "def"
    assert r2.search_keywords is None
    assert (r2.visit_length, r2.age, r2.start_time) == (None, None, None)
    assert r2.city == "a=b"
    assert rows[3].sex == "female" and rows[3].city == "Bolo"
    for empty in (4, 5):
        assert all(v is None for k, v in rows[empty].asDict().items() if k != "record_id")
    assert rows[6].search_keywords == [] and rows[6].click_category_ids is None
    assert rows[6].step_length == -4


def test_update_field(spark):
    folder = write_tables(spark, profile_records=RECORDS)
    rows = {r.record_id: r.record for r in records.update_kv_field(spark, folder, "sex", "unknown").collect()}
    assert rows[1].endswith("|sex=unknown|city=Bobo")
    assert rows[2] == "sessionid=|searchwords=|sessionid=def|visitLength=1x|age=3.5|startTime=2020-01-13 2:0:6|city=a=b"
    assert rows[3] == "sex=unknown|sex=other|city=Bolo"
    assert rows[4] == ""
    assert rows[5] is None


def test_encode_then_decode_round_trip(spark):
    from pyspark.sql import functions as F

    from shoplens.operators.records import decode_profile_records, encode_profile_records

    profiles = spark.createDataFrame(
        [("s1", 1, dt.datetime(2020, 1, 13, 2, 0, 6), None, 4, 5, ["Book", "MacBook"], [30, 51], 20, "eng", "male", "Bobo"),
         ("s2", 2, None, None, None, 1, [], [], 0, None, None, "城市")],
        "session_id string, user_id bigint, start_time timestamp, end_time timestamp, visit_length bigint, "
        "step_length bigint, search_keywords array<string>, click_category_ids array<bigint>, age int, "
        "professional string, sex string, city string",
    )
    encoded = encode_profile_records(profiles)
    texts = {r.session_id: r.record for r in encoded.collect()}
    assert texts["s1"] == ("sessionid=s1|searchwords=Book,MacBook|clickCategoryIds=30,51|visitLength=4|"
                           "stepLength=5|startTime=2020-01-13 02:00:06|age=20|professional=eng|sex=male|city=Bobo")
    assert texts["s2"].startswith("sessionid=s2|searchwords=|clickCategoryIds=|visitLength=|")
    decoded = decode_profile_records(
        encoded.select(F.monotonically_increasing_id().alias("record_id"), "record")
    ).collect()
    back = {r.session_id: r for r in decoded}
    assert back["s1"].search_keywords == ["Book", "MacBook"]
    assert back["s1"].click_category_ids == [30, 51]
    assert back["s1"].start_time == dt.datetime(2020, 1, 13, 2, 0, 6)
    assert back["s2"].city == "城市" and back["s2"].visit_length is None


def test_group_member_labels(spark):
    people = [("Ann", "3", "Bolo"), ("Ann", "3", "Bolo"), ("Bo", None, "Bolo "), ("Cy", " 7", None), (None, "x", None)]
    folder = write_tables(spark, person=people)
    got = {r.addr: r.labels for r in records.group_member_labels(spark, folder).collect()}
    assert got["Bolo"] == ["addr: Bolo name: Ann age: 3", "addr: Bolo name: Ann age: 3"]
    assert got["Bolo "] == ["addr: Bolo  name: Bo age: null"]
    assert got[None] == ["addr: null name: Cy age:  7", "addr: null name: null age: x"]
