"""Approximate reports for very large days: sketches instead of exact distinct sets.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation: each group keeps a fixed-size register array,
merged map-side, whatever its number of distinct values. Quantiles use
Spark's Greenwald-Khanna summaries (``percentile_approx``), whose rank error is
1 / accuracy. Row counts next to the estimates stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.config import SITE_ORIGIN
from clickscope.functions import search_phrase
from clickscope.plans.search import term_counts, with_terms
from clickscope.sources import tables as T

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries (rank error = 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def _estimate(col: str) -> F.Column:
    return F.approx_count_distinct(col, DISTINCT_RSD).cast("double")


def approx_distinct_users_per_website_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and website: exact hits and estimated distinct visitors."""
    return (
        T.tracking(spark, tables)
        .groupBy("year_month", "website_id")
        .agg(F.count(F.lit(1)).alias("hits"), _estimate("user_id").alias("users_est"))
    )


def approx_distinct_ips_per_term(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Per day and term: exact searches and estimated distinct client addresses.

    Most terms have few searches, so the sketches start small and grow with the
    addresses they see (2**14 registers at most, a standard error of about 0.8%).
    """
    addresses = F.hll_sketch_estimate(F.hll_sketch_agg("ip", F.lit(14)))
    return (
        with_terms(T.tracking(spark, tables), base_url)
        .groupBy("year_month", "term")
        .agg(F.count(F.lit(1)).alias("searches"), F.coalesce(addresses, F.lit(0)).cast("double").alias("ips_est"))
    )


def approx_distinct_phrases_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: exact search-page hits and estimated distinct phrases."""
    return (
        T.tracking(spark, tables)
        .select("year_month", search_phrase("uri").alias("phrase"))
        .where(F.col("phrase").isNotNull())
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("hits"), _estimate("phrase").alias("phrases_est"))
    )


def approx_ip_hit_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and website: median, 90th and 99th percentile of hits per address."""
    per_ip = (
        T.tracking(spark, tables)
        .where(F.col("website_id").isNotNull() & F.col("ip").isNotNull())
        .groupBy("year_month", "website_id", "ip")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    q = F.percentile_approx("hits", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        per_ip.groupBy("year_month", "website_id")
        .agg(F.count(F.lit(1)).alias("ips"), q.alias("_q"))
        .select(
            "year_month",
            "website_id",
            "ips",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_search_terms(spark: SparkSession, tables: str, n: int = 20, base_url: str = SITE_ORIGIN) -> DataFrame:
    """The ``n`` most searched terms over the whole store.

    Counts per term are exact (a grouped count combined map-side; memory per
    task is bounded because the hash aggregate spills), and the top ``n`` is a
    bounded take-ordered: each partition forwards at most ``n`` rows. Exact
    counts lie within any error bound an estimate would be given.
    """
    return (
        term_counts(T.tracking(spark, tables), [], base_url)
        .orderBy(F.col("searches").desc(), F.col("term"))
        .limit(n)
        .select("term", F.col("searches").alias("searches_est"))
    )
