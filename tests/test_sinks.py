"""Sinks write what the jobs compute and report what they wrote; reads take bound values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickscope.plans import keywords, search, store, traffic
from clickscope.schema import TRACKING
from clickscope.sources import append_rows, export_report, read_with_schema, write_new_version
from clickscope.sources.tables import read_table, table_location
from tests.compare import normalized


def rows_of(df):
    return normalized(map(tuple, df.collect()))


def test_batch_ingest_appends_by_day_and_quarantines(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "tracking_feed")
    target, held = str(tmp_path / "store"), str(tmp_path / "quarantine")
    first = store.ingest_tracking(feed, target, held)
    assert first["quarantined"] == feed.where("at IS NULL").count()
    stored = read_with_schema(spark, TRACKING, target)
    assert stored.columns[0] == "year_month"
    assert rows_of(stored) == rows_of(store.ingest_tracking_batch(spark, sf001))
    second = store.ingest_tracking(feed, target, held)
    assert second == first
    assert read_with_schema(spark, TRACKING, target).count() == 2 * first["stored"]


def test_history_append_runs_twice(spark, sf001, tmp_path):
    target = str(tmp_path / "history")
    rows = search.daily_search_history(spark, sf001)
    n = append_rows(rows, path=target)
    assert append_rows(rows, path=target) == n
    back = spark.read.parquet(target)
    assert back.count() == 2 * n
    assert back.select("date_log").distinct().count() == 1


def test_reports_round_trip(spark, sf001, tmp_path):
    result = traffic.daily_ip_hits(spark, sf001, 20250614, 1)
    for fmt in ("csv", "json", "parquet"):
        out = export_report(result, str(tmp_path / fmt), fmt)
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", "true").schema("ip string, hits bigint")
        elif fmt == "json":
            reader = reader.schema("ip string, hits bigint")
        assert rows_of(reader.load(out)) == rows_of(result)
    with pytest.raises(ValueError):
        export_report(result, str(tmp_path / "x"), "xml")
    labels = traffic.label_event_times(spark, sf001)
    out = export_report(labels, str(tmp_path / "labels"), "json")
    assert spark.read.json(out).count() == labels.count()


def test_new_versions_never_overwrite(spark, sf001, tmp_path):
    path = str(tmp_path / "v1")
    write_new_version(store.dedupe_tracking(spark, sf001), path, partition_by=["year_month"])
    with pytest.raises(Exception):
        write_new_version(store.dedupe_tracking(spark, sf001), path)


def test_keyword_merge_reports_and_writes(spark, sf001, tmp_path):
    kw = read_table(spark, sf001, "keywords")
    counts = keywords.day_phrase_counts(read_table(spark, sf001, "tracking"), 20250614)
    marked = keywords.merge_counts_marked(kw, counts, 20250614)
    figures = keywords.write_merged_keywords(marked, str(tmp_path / "keywords_v2"))
    written = spark.read.parquet(str(tmp_path / "keywords_v2"))
    assert written.count() == kw.count() + figures["inserted"]
    assert figures["inserted"] + kw.where("year_month_date = 20250614").join(
        counts.select("keyword"), "keyword", "left_semi"
    ).select("keyword").distinct().count() == counts.count()
    assert written.select("id").distinct().count() == written.count()


def test_keyword_changes_set_nulls_and_skip_unknown_ids(spark):
    kw = spark.createDataFrame(
        [(1, 20150711, "a", 97, 5), (2, 20150711, "b", 98, 7)],
        "id bigint, year_month_date int, keyword string, hash_value int, count bigint",
    )
    changes = spark.createDataFrame(
        [(1, 2, 20150712, "bb", 3136, 1), (2, 2, 20150712, "bb", 3136, None), (3, 3, 1, "c", 99, 1)],
        "change_seq bigint, id bigint, year_month_date int, keyword string, hash_value int, count bigint",
    )
    got = sorted(map(tuple, keywords.apply_keyword_changes(kw, changes).collect()))
    assert got == [(1, 20150711, "a", 97, 5), (2, 20150712, "bb", 3136, None)]


def test_read_keywords_binds_values(spark, sf001):
    kw = read_table(spark, sf001, "keywords")
    day, word = kw.where("keyword IS NOT NULL").select("year_month_date", "keyword").first()
    got = keywords.read_keywords_for_day(spark, sf001, day, word)
    assert rows_of(got) == rows_of(kw.where((F.col("year_month_date") == day) & (F.col("keyword") == word)))
    tricky = keywords.read_keywords_for_day(spark, sf001, day, "x' OR '1'='1")
    assert tricky.count() == 0


def test_validated_rows_split(spark, sf001, tmp_path):
    validated = store.validate_tracking_quarantine(spark, sf001)
    figures = store.split_validated(validated, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert figures["clean"] + figures["quarantined"] == validated.count()
    assert spark.read.parquet(str(tmp_path / "quarantine")).where(F.size("problems") == 0).count() == 0


def test_load_tracking_reads_day_folders_in_declared_order(spark, sf001, tmp_path):
    path = str(tmp_path / "by_day")
    read_table(spark, sf001, "tracking").write.partitionBy("year_month").parquet(path)
    loaded = read_with_schema(spark, TRACKING, path)
    assert loaded.columns == [f.name for f in TRACKING.fields]
    assert rows_of(loaded) == rows_of(read_table(spark, sf001, "tracking"))
    assert table_location("/x", "tracking", "orc") == "/x/tracking"


def test_store_versions_are_clustered_by_time(spark, sf001, tmp_path):
    path = str(tmp_path / "v2")
    store.write_tracking_version(store.dedupe_tracking(spark, sf001), path)
    back = read_with_schema(spark, TRACKING, path)
    assert rows_of(back) == rows_of(store.dedupe_tracking(spark, sf001))
