"""Traffic reports: hits per address, URL, hour, website and visitor.

Every report is a grouped count (or a few aggregates) over the page-view
store with filters pushed into the scan. Distinct counts are planned by Spark
as a two-level aggregation (expand, then group by key + value, then by key),
so a crawler address or a busy website never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.config import LOCAL_OFFSET_HOURS, SITE_ORIGIN
from clickscope.functions import (
    date_key,
    day_key_to_date,
    has_search_term,
    is_product_click,
    is_valid_day_key,
    local_hour,
    local_time_label,
)
from clickscope.operators import (
    filter_day,
    filter_time_range,
    filter_uri_equals,
    filter_user,
    filter_website,
    top_n_with_ties,
)
from clickscope.session import cut_lineage
from clickscope.sources import export_report
from clickscope.sources import tables as T

log = logging.getLogger("clickscope")

_LOCAL = dt.timezone(dt.timedelta(hours=LOCAL_OFFSET_HOURS))

DEFAULT_DAY = 20250614
DEFAULT_WEBSITE = 1
DEFAULT_FRAGMENT = "u42"
DEFAULT_URL = "http://shop.example/"
DEFAULT_RANGE_START = dt.datetime(2025, 6, 1, 0, 0, 0, tzinfo=_LOCAL)
DEFAULT_RANGE_END = dt.datetime(2025, 6, 30, 23, 59, 59, tzinfo=_LOCAL)


def _hits() -> F.Column:
    return F.count(F.lit(1)).alias("hits")


def ip_hit_counts(tracking: DataFrame, day: int, website_id: int) -> DataFrame:
    """Hits per address (exact text; null is a group) of one website on one day."""
    if day is None or website_id is None:
        raise ValueError("both a day and a website id are required")
    rows = filter_website(filter_day(tracking, day), website_id)
    return rows.groupBy("ip").agg(_hits())


def daily_ip_hits(
    spark: SparkSession, tables: str, day: int = DEFAULT_DAY, website_id: int = DEFAULT_WEBSITE
) -> DataFrame:
    """The IP report: hits per client address that website ``website_id`` sent on ``day``."""
    return ip_hit_counts(T.tracking(spark, tables), day, website_id)


def write_daily_ip_hits(
    spark: SparkSession, tables: str, out: str, day: int, website_id: int, fmt: str = "csv"
) -> str:
    """Run the IP report and write it as report files (CSV, JSON or Parquet)."""
    return export_report(daily_ip_hits(spark, tables, day, website_id), out, fmt)


def ip_hits_all_days(spark: SparkSession, tables: str) -> DataFrame:
    """Hits per (day, website, address) for the whole store; nulls are groups."""
    return T.tracking(spark, tables).groupBy("year_month", "website_id", "ip").agg(_hits())


def top_ips_per_website_day(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """Per day and website, the ``n`` addresses with most hits, ties kept."""
    counts = (
        T.tracking(spark, tables)
        .where(F.col("website_id").isNotNull() & F.col("ip").isNotNull())
        .groupBy("year_month", "website_id", "ip")
        .agg(_hits())
    )
    return top_n_with_ties(counts, ["year_month", "website_id"], "hits", n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def url_hits_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Hits per exact URL and day."""
    return (
        T.tracking(spark, tables)
        .where(F.col("uri").isNotNull())
        .groupBy("year_month", "uri")
        .agg(_hits())
    )


def top_urls_per_day(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` most hit URLs of each day, ties kept."""
    return top_n_with_ties(url_hits_per_day(spark, tables), ["year_month"], "hits", n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def url_hits_in_range(
    spark: SparkSession,
    tables: str,
    start: dt.datetime = DEFAULT_RANGE_START,
    end: dt.datetime = DEFAULT_RANGE_END,
    uri: str = DEFAULT_URL,
) -> DataFrame:
    """Hits on exactly one URL with ``start < at < end``: one row, 0 when none."""
    rows = filter_uri_equals(filter_time_range(T.tracking(spark, tables), start, end), uri)
    return rows.agg(_hits())


def hourly_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Hits per day, local hour of day and website."""
    return (
        T.tracking(spark, tables)
        .select("year_month", local_hour("at").alias("hour"), "website_id")
        .groupBy("year_month", "hour", "website_id")
        .agg(_hits())
    )


def website_daily_traffic(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Per day and website: hits, distinct addresses and visitors, searches and clicks."""
    return (
        T.tracking(spark, tables)
        .groupBy("year_month", "website_id")
        .agg(
            _hits(),
            F.count_distinct("ip").alias("ips"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(has_search_term("uri", base_url)).alias("searches"),
            F.count_if(is_product_click("uri")).alias("clicks"),
        )
    )


def user_rows(tracking: DataFrame, day: int, fragment: str) -> DataFrame:
    """One day's rows of visitors whose id contains ``fragment``."""
    if fragment is None:
        raise ValueError("a user-id fragment is required")
    return filter_user(filter_day(tracking, day), fragment)


def user_day_activity(
    spark: SparkSession, tables: str, day: int = DEFAULT_DAY, fragment: str = DEFAULT_FRAGMENT
) -> DataFrame:
    """Pages viewed on ``day`` by visitors whose id contains ``fragment``, repeats kept."""
    return user_rows(T.tracking(spark, tables), day, fragment).select("year_month", "uri")


def report_user_activity(activity: DataFrame) -> int:
    """Log how many rows the user lookup found, or a no-result notice; returns the count."""
    found = activity.count()
    if found:
        log.info("user lookup: %d matching page views", found)
    else:
        log.info("user lookup: no page views match")
    return found


def user_day_hit_count(
    spark: SparkSession, tables: str, day: int = DEFAULT_DAY, fragment: str = DEFAULT_FRAGMENT
) -> DataFrame:
    """Page views on ``day`` of visitors whose id contains ``fragment``: one row, 0 when none."""
    return user_rows(T.tracking(spark, tables), day, fragment).agg(_hits())


def user_daily_summary(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Per day and visitor: hits, distinct pages, searches, clicks, first and last event."""
    return (
        T.tracking(spark, tables)
        .where(F.col("user_id").isNotNull())
        .groupBy("year_month", "user_id")
        .agg(
            _hits(),
            F.count_distinct("uri").alias("distinct_uris"),
            F.count_if(has_search_term("uri", base_url)).alias("searches"),
            F.count_if(is_product_click("uri")).alias("clicks"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
    )


def ip_user_fanout(spark: SparkSession, tables: str) -> DataFrame:
    """Per address over all days: hits, distinct visitors, sessions and days."""
    return (
        T.tracking(spark, tables)
        .where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(
            _hits(),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("year_month").alias("days"),
        )
    )


def label_event_times(spark: SparkSession, tables: str) -> DataFrame:
    """Every page view with an unpadded local-time label such as ``2015-3-1 0:0:0+0700``."""
    return T.tracking(spark, tables).select("year_month", "at", local_time_label("at").alias("at_label"))


def log_count(result: DataFrame, what: str) -> int:
    """Log a one-row, one-column figure (a hit count) and return it."""
    value = result.first()[0]
    log.info("%s: %s", what, value)
    return value


# Host of an absolute URL: after "scheme://" and any "user@", up to "/", "?", "#" or ":".
REFERER_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def referer_hosts_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and referring host: hits and distinct visitors; null host for no or non-URL referrers."""
    referer = F.col("referer")
    host = F.when(referer.rlike(REFERER_HOST_PATTERN), F.lower(F.regexp_extract(referer, REFERER_HOST_PATTERN, 1)))
    return (
        T.tracking(spark, tables)
        .select("year_month", host.alias("referer_host"), "user_id")
        .groupBy("year_month", "referer_host")
        .agg(_hits(), F.count_distinct("user_id").alias("users"))
    )


def active_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and website, the different visitors of that day, of 7 days and of 30 days up to it.

    A visitor's day counts in a window until the window has left it behind or the visitor's next
    day takes over. So each visitor's day raises three counts where it starts to count and lowers
    them where it stops, and running sums of these changes give every day's numbers: no day is
    repeated for the windows it lies in.
    """
    spans = {"daily": 1, "weekly": 7, "monthly": 30}
    visits = (
        T.tracking(spark, tables)
        .where(is_valid_day_key("year_month") & (F.col("user_id") != ""))
        .select("website_id", "user_id", day_key_to_date("year_month").alias("day"))
        .distinct()
    )
    following = F.lead("day").over(Window.partitionBy("website_id", "user_id").orderBy("day"))
    ends = [F.least(F.date_add("day", days), F.col("next")) for days in spans.values()]
    none = F.lit(0)
    starts = F.struct("day", *[F.lit(1).alias(name) for name in spans])
    stops = [
        F.struct(end.alias("day"), *[(F.lit(-1) if name == own else none).alias(name) for name in spans])
        for own, end in zip(spans, ends)
    ]
    changes = (
        visits.withColumn("next", following)
        .select("website_id", F.inline(F.array(starts, *stops)))
        .groupBy("website_id", "day")
        .agg(*[F.sum(name).alias(name) for name in spans], F.max(F.col("daily") > 0).alias("visited"))
    )
    changes = cut_lineage(changes)
    last = changes.where("visited").agg(F.max("day")).first()[0]
    in_order = Window.partitionBy("website_id").orderBy("day")
    until = F.least(F.date_sub(F.lead("day").over(in_order), 1), F.lit(last).cast("date"))
    return (
        changes.select("website_id", "day", until.alias("until"), *[F.sum(n).over(in_order).alias(n) for n in spans])
        .where("monthly > 0 and day <= until")
        .withColumn("day", F.explode(F.sequence("day", "until")))
        .select(date_key(F.col("day")).alias("day"), "website_id", *spans)
    )
