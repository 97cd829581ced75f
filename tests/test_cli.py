"""The command line runs the daily jobs end to end against the session in use."""

from __future__ import annotations

import pytest

from clickscope.__main__ import JOBS, main
from clickscope.plans.merchants import product_click_counts_of
from clickscope.sources.jdbc import read_sql_table
from clickscope.sources.tables import tracking


def test_jobs_cover_the_named_reports():
    for name in ("search_term_counts_by_day", "daily_ip_hits", "user_ip_components", "upsert_tracking"):
        assert name in JOBS


def test_search_history_and_ip_hits(spark, sf001, tmp_path):
    target = str(tmp_path / "history")
    assert main(["search-history", "--tables", sf001, "--day", "20250614", "--run-time",
                 "2025-06-15T02:00:00+07:00", "--target", target]) == 0
    assert spark.read.parquet(target).count() > 0
    out = str(tmp_path / "ip")
    assert main(["ip-hits", "--tables", sf001, "--day", "20250614", "--website", "1", "--out", out]) == 0
    assert spark.read.option("header", "true").csv(out).count() > 0
    assert main(["url-hits", "--tables", sf001, "--start", "2025-06-01T00:00:00+07:00",
                 "--end", "2025-06-30T23:59:59+07:00", "--uri", "http://shop.example/"]) == 0
    assert main(["report", "keyword_daily_totals", "--tables", sf001, "--out", str(tmp_path / "kdt")]) == 0


def test_merchant_clicks_and_append_keywords_report_their_figures(spark, sf001, tmp_path, caplog):
    caplog.set_level("INFO", logger="clickscope")
    product, clicks = product_click_counts_of(tracking(spark, sf001)).orderBy("clicks", "product_id").tail(1)[0]
    ids = tmp_path / "ids.txt"
    ids.write_text(f"{product}\n{product}\nproduct_id\n")
    assert main(["merchant-clicks", "--tables", sf001, "--merchant", "7", "--ids", str(ids)]) == 0
    assert f"merchant 7: 2 listed products clicked, {2 * clicks} clicks" in caplog.text
    target = str(tmp_path / "keywords")
    assert main(["append-keywords", "--tables", sf001, "--day", "20250614", "--target", target]) == 0
    written = spark.read.parquet(target)
    assert written.count() == written.select("id").distinct().count() > 0
    assert f"keywords: {written.count()} rows appended for day 20250614" in caplog.text


def test_parallel_database_reads_need_bounds(spark):
    with pytest.raises(ValueError, match="lower_bound"):
        read_sql_table(spark, "jdbc:none", "keywords", partition_column="id")


def test_missing_arguments_are_rejected():
    with pytest.raises(SystemExit):
        main(["ip-hits", "--tables", "x", "--day", "20250614", "--out", "y"])
    with pytest.raises(SystemExit):
        main(["user-activity", "--tables", "x", "--day", "20250614"])
