"""Properties that must hold on the regular tables: histogram totals, the
identity of an empty filter, independence from partitioning, and the
record round trip."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators.records import decode_profile_records, encode_profile_records
from shoplens.params import TaskParams, default_task
from shoplens.plans import categories, sampling, sessions


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_histograms_add_up(spark, data_dir):
    kept = sessions.filter_sessions_by_task(spark, data_dir)
    total = kept.count()
    timed_positive = kept.where(F.col("visit_length") > 0).count()
    steps = sum(r.session_count for r in sessions.step_length_histogram(spark, data_dir).collect())
    visits = sum(r.session_count for r in sessions.visit_length_histogram(spark, data_dir).collect())
    assert steps == total
    assert visits == timed_positive
    assert sessions.session_count(spark, data_dir).collect()[0].session_count == total


def test_filter_with_everything_off_is_the_identity(spark, data_dir):
    off = TaskParams.from_json('{"startDate": "2024-01-01", "endDate": "2024-01-30"}')
    kept = {r.session_id for r in sessions.filter_sessions_by_task(spark, data_dir, off).collect()}
    profiled = {r.session_id for r in sessions.session_profiles(spark, data_dir).collect()}
    assert kept == profiled


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            top = [tuple(r) for r in categories.top_ten_categories(spark, data_dir).collect()]
            ranks = sorted(tuple(r) for r in categories.rank_categories(spark, data_dir).collect())
            sample = sorted(r.session_id for r in sampling.stratified_session_sample(spark, data_dir).collect())
            results.append((top, ranks, sample))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_every_hour_gets_exactly_its_quota(spark, data_dir):
    quotas = {(r.start_date, r.start_hour): r.quota
              for r in sampling.hourly_sample_quota(spark, data_dir, budget=1500).collect() if r.quota > 0}
    picked = sampling.stratified_session_sample(spark, data_dir, budget=1500, seed=11).collect()
    counts = {}
    for r in picked:
        key = (r.start_time.date(), r.start_time.hour)
        counts[key] = counts.get(key, 0) + 1
    assert counts == quotas


def test_decoding_inverts_encoding_on_real_profiles(spark, data_dir):
    task = default_task()
    profiles = sessions.session_profiles(spark, data_dir, TaskParams(task.start_date, task.end_date))
    plain = profiles.where(
        ~F.exists("search_keywords", lambda w: w.rlike("[|,=]") | (w == ""))
        & ~F.coalesce(F.col("professional"), F.lit("")).rlike("[|=]")
        & ~F.coalesce(F.col("city"), F.lit("")).rlike("[|=]")
        & ~F.coalesce(F.col("sex"), F.lit("")).rlike("[|=]")
    )
    encoded = encode_profile_records(plain).select(
        F.monotonically_increasing_id().alias("record_id"), "session_id", "record"
    )
    decoded = decode_profile_records(encoded.select("record_id", "record")).drop("record_id")
    cols = ["session_id", "visit_length", "step_length", "start_time", "age", "professional", "sex", "city"]

    def nonempty(c):
        return F.when(F.col(c) != "", F.col(c))

    expected = plain.select(
        "session_id", "visit_length", "step_length", "start_time", "age",
        nonempty("professional").alias("professional"), nonempty("sex").alias("sex"), nonempty("city").alias("city"),
        F.when(F.size("search_keywords") > 0, F.col("search_keywords")).alias("search_keywords"),
        F.when(F.size("click_category_ids") > 0, F.col("click_category_ids")).alias("click_category_ids"),
    )
    got = decoded.select(*cols, "search_keywords", "click_category_ids")
    assert expected.count() > 0
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0
