"""Visitor behaviour: sessions, visits, funnels, attribution, retention, identity, crawlers, demand.

These jobs follow events in time within a session or a visitor. None of
them puts a whole session or visitor in one task: per-group figures are
aggregates combined map-side, and ordered look-backs use
``operators.latest_before``, whose row-level windows are cut into hourly
buckets.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.config import SITE_ORIGIN, VISIT_GAP_MINUTES
from clickscope.functions import (
    date_key,
    day_key_to_date,
    has_search_term,
    is_product_click,
    is_valid_day_key,
    local_hour,
    product_id,
    search_term,
)
from clickscope.operators import bipartite_components, latest_before
from clickscope.session import materialize
from clickscope.sources import tables as T

_US_PER_MINUTE = 60 * 1_000_000


def _sessions(spark: SparkSession, tables: str) -> DataFrame:
    return T.tracking(spark, tables).where(F.col("session_id").isNotNull())


def session_summary(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """One row per session: hits, first and last event, visitors, searches, clicks."""
    return (
        _sessions(spark, tables)
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(has_search_term("uri", base_url)).alias("searches"),
            F.count_if(is_product_click("uri")).alias("clicks"),
        )
    )


def search_then_click_sessions(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Sessions with a click after their first search: time of that search and of the first later click."""
    rows = _sessions(spark, tables)
    first_search = (
        rows.where(has_search_term("uri", base_url))
        .groupBy("session_id")
        .agg(F.min("at").alias("first_search_at"))
    )
    clicks = rows.where(is_product_click("uri")).select("session_id", "at")
    return (
        clicks.join(first_search, on="session_id", how="inner")
        .where(F.col("at") > F.col("first_search_at"))
        .groupBy("session_id", "first_search_at")
        .agg(F.min("at").alias("first_click_at"))
    )


def daily_search_click_funnel(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Per day: sessions, sessions that searched, that clicked, and that clicked after searching.

    A session clicked after searching exactly when its latest click of the day
    is later than its earliest search of the day, so two grouped passes do it.
    """
    per_session = (
        _sessions(spark, tables)
        .groupBy("year_month", "session_id")
        .agg(
            F.min(F.when(has_search_term("uri", base_url), F.col("at"))).alias("first_search"),
            F.max(F.when(is_product_click("uri"), F.col("at"))).alias("last_click"),
            F.max(is_product_click("uri")).alias("clicked"),
        )
    )
    return per_session.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("first_search").isNotNull()).alias("search_sessions"),
        F.count_if(F.col("clicked")).alias("click_sessions"),
        F.count_if(F.col("last_click") > F.col("first_search")).alias("search_then_click_sessions"),
    )


def search_click_attribution(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Clicks credited to the terms searched at the latest instant before them in the session.

    Searches are reduced to distinct (session, instant, term) and clicks to
    counted (session, instant, product); the look-back for the latest earlier
    search instant runs on their union, bucketed by hour.
    """
    rows = _sessions(spark, tables).select(
        "session_id",
        F.unix_micros("at").alias("t"),
        search_term("uri", base_url).alias("term"),
        F.when(is_product_click("uri"), product_id("uri")).alias("product_id"),
        is_product_click("uri").alias("is_click"),
    )
    searches = rows.where(F.col("term").isNotNull()).select("session_id", "t", "term").distinct()
    clicks = (
        rows.where(F.col("is_click"))
        .groupBy("session_id", "t", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    search_instants = searches.select("session_id", "t").distinct().select(
        "session_id",
        "t",
        F.col("t").alias("search_t"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("bigint").alias("n"),
    )
    timeline = search_instants.unionByName(
        clicks.select("session_id", "t", F.lit(None).cast("bigint").alias("search_t"), "product_id", "n")
    )
    looked_back = latest_before(timeline, ["session_id"], "t", "search_t", "last_search_t", strict=True)
    credited = looked_back.where(F.col("n").isNotNull() & F.col("last_search_t").isNotNull()).select(
        "session_id", F.col("last_search_t").alias("t"), "product_id", "n"
    )
    return (
        credited.join(searches, on=["session_id", "t"], how="inner")
        .groupBy("term", "product_id")
        .agg(F.sum("n").cast("bigint").alias("clicks"))
    )


def product_search_share(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Per day and product, clicks made after a search in the same session, and all others.

    Only a session's first search matters. These instants are stored before the join, so that
    Spark can split a session with very many clicks between tasks.
    """
    rows = T.tracking(spark, tables)
    searches = rows.where(F.col("session_id").isNotNull() & has_search_term("uri", base_url))
    first = materialize(searches.groupBy("session_id").agg(F.min("at").alias("first_search_at")), "first-searches")
    clicks = rows.where(is_product_click("uri")).select("year_month", "session_id", "at", product_id("uri").alias("product_id"))
    after = F.coalesce(F.col("at") > F.col("first_search_at"), F.lit(False))
    return (
        clicks.join(first, "session_id", "left")
        .groupBy("year_month", "product_id")
        .agg(F.count_if(after).alias("clicks_after_search"), F.count_if(~after).alias("other_clicks"))
    )


def sessionize_by_inactivity(
    spark: SparkSession, tables: str, gap_minutes: int = VISIT_GAP_MINUTES
) -> DataFrame:
    """Visits per visitor: a new visit starts after more than ``gap_minutes`` without events.

    Works on distinct (visitor, instant) with their row counts. The previous
    instant of each gives the visit starts; the latest start at or before
    each instant names its visit.
    """
    instants = (
        T.tracking(spark, tables)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.unix_micros("at").alias("t"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    with_prev = latest_before(instants, ["user_id"], "t", "t", "prev_t", strict=True, keep_bucket=True)
    starts = with_prev.withColumn(
        "start_t",
        F.when(
            F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") > F.lit(gap_minutes * _US_PER_MINUTE)),
            F.col("t"),
        ),
    ).drop("prev_t")
    visits = latest_before(starts, ["user_id"], "t", "start_t", "visit_t", strict=False)
    return visits.groupBy("user_id", "visit_t").agg(
        F.timestamp_micros(F.min("t")).alias("visit_start"),
        F.timestamp_micros(F.max("t")).alias("visit_end"),
        F.sum("n").cast("bigint").alias("hits"),
    ).drop("visit_t")


def user_retention_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct returning visitors per first-seen day and days since."""
    active = (
        T.tracking(spark, tables)
        .where(F.col("user_id").isNotNull() & (F.col("user_id") != "") & is_valid_day_key("year_month"))
        .select("user_id", "year_month")
        .distinct()
    )
    first = active.groupBy("user_id").agg(F.min("year_month").alias("first_day"))
    return (
        active.join(first, on="user_id", how="inner")
        .select(
            "first_day",
            F.datediff(day_key_to_date("year_month"), day_key_to_date("first_day")).alias("day_offset"),
        )
        .groupBy("first_day", "day_offset")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def user_ip_components(spark: SparkSession, tables: str) -> DataFrame:
    """Visitors grouped through shared client addresses: each gets its component's smallest id."""
    rows = T.tracking(spark, tables).where(
        F.col("user_id").isNotNull() & (F.col("user_id") != "")
    )
    users = rows.select("user_id").distinct()
    edges = rows.where(F.col("ip").isNotNull()).select("user_id", "ip").distinct()
    labelled = bipartite_components(edges, "user_id", "ip", "component")
    return users.join(labelled, on="user_id", how="left").select(
        "user_id", F.coalesce("component", "user_id").alias("component")
    )


def crawler_ip_detection(spark: SparkSession, tables: str) -> DataFrame:
    """A crawler score per client address, from how its traffic looks.

    Features per address: hits, busiest-minute rate, share of anonymous hits,
    hits per distinct visitor and per session, and spread over hours of the
    day. Each feature is turned into a 0-1 signal and the score is their
    mean; addresses scoring 0.5 or more are flagged. Only aggregates are used,
    so a crawler with a large share of all rows is reduced map-side.
    """
    rows = T.tracking(spark, tables).where(F.col("ip").isNotNull())
    per_minute = (
        rows.groupBy("ip", F.date_trunc("minute", "at").alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("ip")
        .agg(F.max("n").alias("peak_per_minute"), F.count(F.lit(1)).alias("active_minutes"))
    )
    per_ip = rows.groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(local_hour("at")).alias("active_hours"),
        F.avg(F.col("user_id").isNull().cast("double")).alias("anonymous_share"),
    )
    f = per_ip.join(per_minute, on="ip", how="inner")
    signals = [
        F.least(F.lit(1.0), F.log10(F.col("hits")) / F.lit(4.0)),
        F.least(F.lit(1.0), F.col("peak_per_minute") / F.lit(30.0)),
        F.col("anonymous_share"),
        F.least(F.lit(1.0), F.col("hits") / F.greatest(F.col("sessions"), F.lit(1)) / F.lit(200.0)),
        F.col("active_hours") / F.lit(24.0),
    ]
    score = sum(signals[1:], signals[0]) / F.lit(float(len(signals)))
    return f.select(
        "ip",
        "hits",
        "users",
        "sessions",
        "active_minutes",
        "peak_per_minute",
        "active_hours",
        F.round("anonymous_share", 4).alias("anonymous_share"),
        F.round(score, 4).alias("crawler_score"),
        (score >= 0.5).alias("is_crawler"),
    )


def daily_term_counts(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Searches per term and calendar day ``d``, from history and page views.

    The search-history table gives each day's last run (a run on day D counts
    the searches of D - 1); page views give the days the history does not
    cover. Day keys that are not real dates are left out.
    """
    from clickscope.plans.history import last_runs
    from clickscope.plans.search import term_counts

    logged = (
        last_runs(T.history_search(spark, tables))
        .groupBy(F.col("run_day").alias("run_day"), F.col("key_name").alias("term"))
        .agg(F.sum("total_count").alias("searches"))
        .select(
            date_key(F.date_sub(day_key_to_date("run_day"), 1)).alias("year_month"), "term", "searches"
        )
    )
    observed = term_counts(
        T.tracking(spark, tables).where(is_valid_day_key("year_month")), ["year_month"], base_url
    )
    covered = logged.select("year_month").distinct()
    return (
        logged.unionByName(observed.join(covered, on="year_month", how="left_anti"))
        .select("term", day_key_to_date("year_month").alias("d"), F.col("searches").cast("bigint").alias("searches"))
    )


def forecast_daily_counts(daily: DataFrame, horizon_days: int = 7, half_life_days: float = 7.0) -> DataFrame:
    """Forecast the ``horizon_days`` after the last day of ``(term, d, searches)``.

    A term's forecast is its mean daily count over all days, missing days
    counting as 0, where a day weighs half as much as one ``half_life_days``
    later. Every term ever searched has a forecast. The searches show no weekly
    pattern or trend: on held-out weeks, allowing for either raised the error.
    """
    first_day, last_day = daily.select(F.min("d"), F.max("d")).first() or (None, None)
    if last_day is None:
        first_day = last_day = date(1970, 1, 1)
    keep = 0.5 ** (1 / half_life_days)
    weights = (1 - keep ** ((last_day - first_day).days + 1)) / (1 - keep)
    weighted = F.col("searches") * F.pow(F.lit(keep), F.datediff(F.lit(last_day), F.col("d")))
    per_term = daily.groupBy("term").agg((F.sum(weighted) / F.lit(weights)).alias("level"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    return per_term.withColumn("ahead", ahead).select(
        "term",
        date_key(F.date_add(F.lit(last_day), F.col("ahead"))).alias("forecast_day"),
        F.round("level", 3).alias("forecast_searches"),
    )


def term_demand_forecast(
    spark: SparkSession,
    tables: str,
    horizon_days: int = 7,
    base_url: str = SITE_ORIGIN,
) -> DataFrame:
    """Next ``horizon_days`` daily searches per term, from all history and page views."""
    daily = materialize(daily_term_counts(spark, tables, base_url), "daily-term-counts")
    return forecast_daily_counts(daily, horizon_days)
