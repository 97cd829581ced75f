"""Laws that tie the reports to each other and to the tables, over sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickscope.plans import behavior, merchants, search, store, traffic
from clickscope.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


def total(df, column):
    return df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]


def test_hit_counts_sum_to_the_table(spark, tables):
    rows = read_table(spark, tables, "tracking").count()
    assert total(traffic.ip_hits_all_days(spark, tables), "hits") == rows
    assert total(traffic.website_daily_traffic(spark, tables), "hits") == rows
    assert total(traffic.hourly_traffic(spark, tables), "hits") == rows
    assert total(store.day_partition_summary(spark, tables), "row_count") == rows


def test_ip_report_is_a_slice_of_all_days(spark, tables):
    day, site = 20250614, 1
    one = {r["ip"]: r["hits"] for r in traffic.daily_ip_hits(spark, tables, day, site).collect()}
    all_days = traffic.ip_hits_all_days(spark, tables).where(
        (F.col("year_month") == day) & (F.col("website_id") == site)
    )
    assert one == {r["ip"]: r["hits"] for r in all_days.collect()}


def test_search_counts_sum_to_tagged_rows(spark, tables):
    tagged = search.tag_search_terms(spark, tables).where(F.col("term").isNotNull()).count()
    assert total(search.search_term_counts_by_day(spark, tables), "searches") == tagged
    phrases = search.tag_search_phrases(spark, tables).where(F.col("phrase").isNotNull()).count()
    assert total(search.search_phrase_counts_by_day(spark, tables), "searches") == phrases


def test_one_user_day_equals_the_all_days_report(spark, tables):
    day = 20250614
    one = {r["term"]: r["searches"] for r in search.user_search_terms(spark, tables, day).collect()}
    all_days = search.user_search_terms_all_days(spark, tables).where(F.col("year_month") == day)
    assert one == {r["term"]: r["searches"] for r in all_days.collect()}


def test_funnel_counts_are_ordered(spark, tables):
    bad = behavior.daily_search_click_funnel(spark, tables).where(
        (F.col("search_then_click_sessions") > F.least("search_sessions", "click_sessions"))
        | (F.col("search_sessions") > F.col("sessions"))
        | (F.col("click_sessions") > F.col("sessions"))
    )
    assert bad.count() == 0


def test_visits_do_not_overlap_and_cover_every_row(spark, tables):
    visits = behavior.sessionize_by_inactivity(spark, tables)
    rows = read_table(spark, tables, "tracking").where(F.col("user_id").isNotNull()).count()
    assert total(visits, "hits") == rows
    w = Window.partitionBy("user_id").orderBy("visit_start")
    gaps = visits.withColumn("previous_end", F.lag("visit_end").over(w)).where(
        F.col("previous_end").isNotNull()
        & (F.unix_micros("visit_start") - F.unix_micros("previous_end") <= 30 * 60 * 1_000_000)
    )
    assert gaps.count() == 0


def test_retention_offsets_never_exceed_the_cohort(spark, tables):
    cohorts = behavior.user_retention_cohorts(spark, tables)
    sizes = cohorts.where(F.col("day_offset") == 0).select("first_day", F.col("users").alias("size"))
    assert cohorts.join(sizes, "first_day").where(F.col("users") > F.col("size")).count() == 0
    assert cohorts.where(F.col("day_offset") < 0).count() == 0


def test_merchant_days_add_up_to_the_merchant_summary(spark, tables):
    summary = merchants.merchant_click_summary(spark, tables, 1).first()
    per_day = merchants.merchant_clicks_per_day(spark, tables).where(F.col("merchant_id") == 1)
    assert total(per_day, "total_clicks") == summary["total_clicks"]
