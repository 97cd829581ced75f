"""Audits and totals of the search-history table.

The table receives one row per (run, term) from the daily job. A run is one
distinct ``date_log``; its run day is the local calendar day of ``date_log``.
Some days ran twice and some rows were stored twice, so totals keep only each
day's last run and count identical rows once. The 32-bit hash is recomputed
after grouping, once per distinct text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions import java_string_hash, local_day_key
from clickscope.sources import tables as T


def history_hash_audit(spark: SparkSession, tables: str) -> DataFrame:
    """(term, stored hash) pairs whose hash differs from the term's, with their row counts."""
    pairs = (
        T.history_search(spark, tables)
        .groupBy("key_name", "key_hash")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("expected_hash", java_string_hash("key_name"))
    )
    return pairs.where(~F.col("key_hash").eqNullSafe(F.col("expected_hash"))).select(
        "key_name", "key_hash", "expected_hash", "row_count"
    )


def history_hash_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Hash values shared by two or more distinct terms, with the first and last term."""
    terms = (
        T.history_search(spark, tables)
        .select("key_name")
        .distinct()
        .withColumn("key_hash", java_string_hash("key_name"))
    )
    return (
        terms.groupBy("key_hash")
        .agg(
            F.count(F.lit(1)).alias("terms"),
            F.min("key_name").alias("first_term"),
            F.max("key_name").alias("last_term"),
        )
        .where(F.col("terms") > 1)
    )


def with_run_day(history: DataFrame) -> DataFrame:
    return history.withColumn("run_day", local_day_key("date_log"))


def history_rerun_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Run days with more than one run or with rows stored twice."""
    distinct_rows = (
        with_run_day(T.history_search(spark, tables))
        .groupBy("run_day", "key_name", "key_hash", "total_count", "date_log", "web_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        distinct_rows.groupBy("run_day")
        .agg(
            F.count_distinct("date_log").alias("runs"),
            F.sum("copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("_distinct"),
        )
        .withColumn("duplicate_rows", F.col("row_count") - F.col("_distinct"))
        .where((F.col("runs") > 1) | (F.col("duplicate_rows") > 0))
        .select("run_day", "runs", "row_count", "duplicate_rows")
    )


def last_runs(history: DataFrame) -> DataFrame:
    """The rows of each run day's latest run, identical rows counted once.

    The latest run per day is a grouped maximum (one row per day); it is
    semi-joined back, and Spark broadcasts it when it proves small.
    """
    dated = with_run_day(history)
    latest = dated.groupBy("run_day").agg(F.max("date_log").alias("date_log"))
    return dated.join(latest, on=["run_day", "date_log"], how="left_semi").distinct()


def history_term_totals(spark: SparkSession, tables: str) -> DataFrame:
    """All-time totals per term, each day's last run counted once."""
    return (
        last_runs(T.history_search(spark, tables))
        .groupBy("key_name")
        .agg(
            F.count_distinct("run_day").alias("run_days"),
            F.sum("total_count").cast("bigint").alias("total_searches"),
            F.min("run_day").alias("first_day"),
            F.max("run_day").alias("last_day"),
        )
    )
