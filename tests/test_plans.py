"""Plan shape: filters reach the scan, reads are pruned, no Python runs in any job,
and top-k reports limit groups before the shuffle."""

from __future__ import annotations

import pytest

from clickscope.plans import approx, behavior, history, keywords, merchants, search, store, traffic
from clickscope.schema import TRACKING
from clickscope.sources import read_with_schema
from clickscope.sources.tables import read_table

BATCH_JOBS = [
    (m, n)
    for m in (search, traffic, merchants, history, keywords, store, behavior, approx)
    for n in dir(m)
    if not n.startswith("_") and n in {
        "search_term_counts_by_day", "search_phrase_counts_by_day", "website_daily_traffic",
        "user_daily_summary", "session_summary", "daily_search_click_funnel", "search_click_attribution",
        "sessionize_by_inactivity", "merchant_clicks_per_day", "merchant_list_audit", "history_term_totals",
        "update_keywords", "merge_term_counts_into_keywords", "upsert_tracking", "tracking_key_collisions",
        "validate_tracking_quarantine", "approx_ip_hit_quantiles", "hash_keywords", "term_daily_trend",
        "zero_click_search_terms", "search_category_counts", "referer_hosts_per_day", "search_refinements",
        "search_exits", "user_ip_components", "term_demand_forecast",
    }
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_no_python_evaluation(spark, sf0001, module, name):
    text = plan_text(getattr(module, name)(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_day_filter_prunes_partitions_and_columns(spark, sf0001, tmp_path):
    path = str(tmp_path / "by_day")
    read_table(spark, sf0001, "tracking").write.partitionBy("year_month").parquet(path)
    tracking = read_with_schema(spark, TRACKING, path)
    counts = search.search_term_counts(tracking, 20250614)
    text = plan_text(counts)
    assert "PartitionFilters: [isnotnull(year_month" in text and "= 20250614" in text
    assert "StringContains(uri,http://shop.example/s/)" in text
    assert "ReadSchema: struct<uri:string>" in text


def test_ip_report_pushes_filters(spark, sf0001):
    text = plan_text(traffic.daily_ip_hits(spark, sf0001, 20250614, 1))
    assert "EqualTo(year_month,20250614)" in text and "EqualTo(website_id,1)" in text
    assert "ReadSchema: struct<year_month:int,ip:string,website_id:int>" in text


def test_top_k_limits_groups_before_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(search.top_search_terms_per_day(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize(
    "module,name",
    [(store, "tracking_key_collisions"), (store, "dedupe_tracking"), (store, "upsert_tracking"), (traffic, "ip_user_fanout")],
)
def test_every_shuffle_is_pre_aggregated(spark, sf0001, module, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(getattr(module, name)(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = text.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        below = lines[i + 1]
        assert "Aggregate(" in below and ("partial_" in below or "functions=[]" in below)


def test_time_range_reaches_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(traffic.url_hits_in_range(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThan(at," in text and "LessThan(at," in text
    assert "GreaterThanOrEqual(year_month,20250601)" in text and "LessThanOrEqual(year_month,20250630)" in text
    assert "EqualTo(uri,http://shop.example/)" in text


def test_visits_read_the_table_once_and_reuse_the_bucket_partitioning(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(behavior.sessionize_by_inactivity(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "FileScan" not in text
    assert text.count("Scan ExistingRDD") == 2
    assert text.count("Exchange hashpartitioning") <= 3
