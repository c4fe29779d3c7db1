"""Physical plans: filters and column pruning reach the scan, the top ten is
a distributed top-k, and no query runs Python code per row."""

import pytest

from shoplens.plans import ads, categories, pages, records, sampling, sessions


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_date_range_and_columns_reach_the_scan(spark, data_root):
    text = formatted(categories.top_ten_categories(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(date,2024-01-01)" in text
    assert "LessThanOrEqual(date,2024-01-30)" in text
    read_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas
    # Without keyword filters the flagship never reads keywords or product ids.
    for line in read_schemas:
        assert "search_keyword" not in line and "product_ids" not in line


def test_top_ten_is_take_ordered(spark, data_root):
    df = categories.top_ten_categories(spark, f"{data_root}/sf0.001")
    assert "TakeOrderedAndProject" in plan_text(df)


@pytest.mark.parametrize(
    "query",
    [
        categories.top_ten_categories,
        categories.product_full_counts,
        sessions.session_profiles,
        sessions.session_length_report,
        sampling.hourly_sample_quota,
        records.decode_kv_records,
        records.encode_kv_records,
        ads.stream_blacklist_filter,
        ads.ad_daily_reach_approx,
        pages.page_conversion_rate,
    ],
)
def test_no_python_evaluation(spark, data_root, query):
    text = plan_text(query(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_category_counts_aggregate_before_the_session_join(spark, data_root):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = categories.top_ten_categories(spark, f"{data_root}/sf0.001")
        df.collect()
        text = formatted(df)
        assert "SortMergeJoin Inner" in text
        assert "LeftSemi" not in text
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
