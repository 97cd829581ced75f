"""Search reports: what people searched for, per day, term, phrase, site or visitor.

A *term* is the first token of a wrapped search request (``search_term``); a
*phrase* is the whole lower-cased query of a search-page URL
(``search_phrase``). Counts are events, duplicates included. Every report is
one scan with pushed filters, a projection, and one grouped count that Spark
combines map-side, so a hot term (a third of all searches) is reduced before
the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.config import LOCAL_OFFSET_HOURS, SITE_ORIGIN
from clickscope.functions import (
    day_key_to_date,
    has_search_term,
    is_valid_day_key,
    java_string_hash,
    local_wall_clock_instant,
    search_phrase,
    search_term,
)
from clickscope.operators import filter_day, filter_search_hits, filter_user, top_n_with_ties
from clickscope.sources import tables as T

_LOCAL = dt.timezone(dt.timedelta(hours=LOCAL_OFFSET_HOURS))

# Defaults of the packaged daily job: the day it reports and when it runs.
DEFAULT_DAY = 20250614
DEFAULT_RUN_TIME = dt.datetime(2025, 6, 15, 2, 0, 0, tzinfo=_LOCAL)
DEFAULT_FRAGMENT = "u42"


def with_terms(tracking: DataFrame, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Search hits with a readable term: ``term`` added, rows without one dropped."""
    return (
        filter_search_hits(tracking, base_url)
        .where(has_search_term("uri", base_url))
        .withColumn("term", search_term("uri", base_url))
    )


def term_counts(tracking: DataFrame, group_by: list[str], base_url: str = SITE_ORIGIN) -> DataFrame:
    """Searches per ``group_by`` + term."""
    return (
        with_terms(tracking, base_url)
        .groupBy(*group_by, "term")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


def search_term_counts(tracking: DataFrame, day: int, base_url: str = SITE_ORIGIN) -> DataFrame:
    """One day's searches per term: ``(term, searches)``."""
    return term_counts(filter_day(tracking, day), [], base_url)


def search_term_counts_by_day(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """The daily search report for every stored day key at once: ``(year_month, term, searches)``."""
    return term_counts(T.tracking(spark, tables), ["year_month"], base_url)


def search_phrase_counts_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Searches per whole lower-cased phrase and day: ``(year_month, phrase, searches)``."""
    return (
        T.tracking(spark, tables)
        .select("year_month", search_phrase("uri").alias("phrase"))
        .where(F.col("phrase").isNotNull())
        .groupBy("year_month", "phrase")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


def search_terms_by_website(
    spark: SparkSession, tables: str, day: int = DEFAULT_DAY, base_url: str = SITE_ORIGIN
) -> DataFrame:
    """One day's searches per term and website; a null website is its own group."""
    return term_counts(filter_day(T.tracking(spark, tables), day), ["website_id"], base_url)


def top_search_terms_per_day(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` most searched terms of each day, ties at the cut-off kept."""
    counts = search_term_counts_by_day(spark, tables)
    return top_n_with_ties(counts, ["year_month"], "searches", n).select(
        "year_month", "term", "searches", F.col("rank").cast("int").alias("rank")
    )


def term_daily_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Day-over-day change of every term's searches (0 when the term was absent the day before).

    The window runs over the counts, which hold one row per term and day.
    """
    counts = search_term_counts_by_day(spark, tables).where(is_valid_day_key("year_month"))
    days = Window.partitionBy("term").orderBy("_date")
    follows = F.date_add(F.lag("_date").over(days), 1) == F.col("_date")
    previous = F.when(follows, F.lag("searches").over(days)).otherwise(0).cast("bigint")
    return (
        counts.withColumn("_date", day_key_to_date("year_month"))
        .withColumn("previous_searches", previous)
        .select("year_month", "term", "searches", "previous_searches")
        .withColumn("change", F.col("searches") - F.col("previous_searches"))
    )


def unparsed_search_hits(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Per day: search-page hits, those whose term cannot be read, and those giving ``""``."""
    term = search_term("uri", base_url)
    return (
        filter_search_hits(T.tracking(spark, tables), base_url)
        .select("year_month", term.alias("term"))
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).alias("search_hits"),
            F.count_if(F.col("term").isNull()).alias("null_terms"),
            F.count_if(F.col("term") == "").alias("empty_terms"),
        )
    )


def distinct_users_per_term(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Per day and term: searches, and distinct visitors (null and ``""`` ignored)."""
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    return (
        with_terms(T.tracking(spark, tables), base_url)
        .groupBy("year_month", "term")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct(user).alias("users"))
    )


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def history_rows(counts: DataFrame, logged_at, web_id: int) -> DataFrame:
    """Search-history rows from ``(term, searches)``: name, hash, count, run time, site.

    The hash is computed after grouping, once per distinct term.
    """
    return counts.select(
        F.col("term").alias("key_name"),
        java_string_hash("term").alias("key_hash"),
        F.col("searches").cast("bigint").alias("total_count"),
        _as_column(logged_at).cast("timestamp").alias("date_log"),
        F.lit(web_id).cast("int").alias("web_id"),
    )


def write_search_history(
    counts: DataFrame,
    logged_at,
    web_id: int = 1,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> int:
    """Append ``(term, searches)`` counts to the search-history table; returns the rows written.

    Rows are ``(key_name, key_hash, total_count, date_log, web_id)``. A rerun
    appends again; nothing is replaced. For a database, pass ``fmt="jdbc"``
    and the connection in ``options``; partitions write in parallel batches.
    """
    from clickscope.sources import append_rows

    return append_rows(history_rows(counts, logged_at, web_id), fmt=fmt, path=path, options=options)


def daily_search_history(
    spark: SparkSession,
    tables: str,
    day: int = DEFAULT_DAY,
    base_url: str = SITE_ORIGIN,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    web_id: int = 1,
) -> DataFrame:
    """The packaged daily job: one day's term counts as rows for the search-history table.

    ``run_time`` and ``web_id`` are passed in, so a rerun produces the same
    rows. Append them with ``sources.append_rows`` (or ``write_jdbc``): a rerun
    appends again and nothing is replaced.
    """
    counts = search_term_counts(T.tracking(spark, tables), day, base_url)
    return history_rows(counts, run_time, web_id)


def backfill_search_history(
    spark: SparkSession,
    tables: str,
    base_url: str = SITE_ORIGIN,
    web_id: int = 1,
    run_hour: int = 2,
) -> DataFrame:
    """The daily search-history job for every valid day key at once.

    Each day's rows carry ``date_log`` = ``run_hour``:00 local time on the
    following day, as if the daily job had run then. Keys that are not real
    dates (month keys such as ``202506``) are skipped. One scan and one
    grouped count cover all days; append the result in one job.
    """
    counts = term_counts(
        T.tracking(spark, tables).where(is_valid_day_key("year_month")), ["year_month"], base_url
    )
    logged_at = local_wall_clock_instant(F.date_add(day_key_to_date("year_month"), 1), run_hour)
    return history_rows(counts, logged_at, web_id)


def new_terms_vs_history(
    spark: SparkSession, tables: str, day: int = DEFAULT_DAY, base_url: str = SITE_ORIGIN
) -> DataFrame:
    """Terms searched on ``day`` that the search history has never recorded."""
    counts = search_term_counts(T.tracking(spark, tables), day, base_url)
    known = T.history_search(spark, tables).select(F.col("key_name").alias("term")).distinct()
    return counts.join(known, on="term", how="left_anti")


def user_search_terms(
    spark: SparkSession,
    tables: str,
    day: int = DEFAULT_DAY,
    fragment: str = DEFAULT_FRAGMENT,
    base_url: str = SITE_ORIGIN,
) -> DataFrame:
    """What visitors whose id contains ``fragment`` searched for on ``day``, pooled."""
    rows = filter_user(filter_day(T.tracking(spark, tables), day), fragment)
    return (
        rows.select(search_term("uri", base_url).alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


def user_search_terms_all_days(
    spark: SparkSession, tables: str, fragment: str = DEFAULT_FRAGMENT, base_url: str = SITE_ORIGIN
) -> DataFrame:
    """A visitor's search counts per day and term, for ids containing ``fragment``."""
    rows = filter_user(T.tracking(spark, tables), fragment)
    return (
        rows.select("year_month", search_term("uri", base_url).alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("year_month", "term")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


def tag_search_terms(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Every page view with the term of its wrapped search request, or null."""
    return T.tracking(spark, tables).select(
        "year_month", "at", "uri", search_term("uri", base_url).alias("term")
    )


def tag_search_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Every page view with the phrase of its search-page URL, or null."""
    return T.tracking(spark, tables).select("year_month", "at", "uri", search_phrase("uri").alias("phrase"))


__all__ = [
    "backfill_search_history",
    "daily_search_history",
    "distinct_users_per_term",
    "new_terms_vs_history",
    "search_phrase_counts_by_day",
    "search_term_counts",
    "search_term_counts_by_day",
    "search_terms_by_website",
    "tag_search_phrases",
    "tag_search_terms",
    "term_daily_trend",
    "top_search_terms_per_day",
    "unparsed_search_hits",
    "user_search_terms",
    "user_search_terms_all_days",
]


def zero_click_search_terms(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Per day and term: searches in a session, and those after which the session clicked no product that day.

    A search counts as zero-click when its session has no product click later
    than the search on the same day key. The latest click per (day, session)
    is a grouped maximum combined map-side; the searches are joined to it.
    Searches without a session id are left out.
    """
    from clickscope.functions import is_product_click

    rows = T.tracking(spark, tables).where(F.col("session_id").isNotNull())
    last_click = (
        rows.where(is_product_click("uri"))
        .groupBy("year_month", "session_id")
        .agg(F.max("at").alias("last_click_at"))
    )
    searches = with_terms(rows, base_url).select("year_month", "session_id", "at", "term")
    return (
        searches.join(last_click, on=["year_month", "session_id"], how="left")
        .groupBy("year_month", "term")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count_if(
                F.col("last_click_at").isNull() | (F.col("last_click_at") <= F.col("at"))
            ).alias("zero_click_searches"),
        )
    )


def search_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and category id: search-page hits whose query sits under ``cat-<digits>/``.

    The URL must have the search-page shape of ``search_phrase``; the id is the
    digits of its leading ``cat-`` segment (possibly empty).
    """
    from clickscope.functions import search_page_query

    captured = search_page_query("uri")
    category = F.when(captured.rlike("^cat-[0-9]*/"), F.regexp_extract(captured, "^cat-([0-9]*)/", 1))
    return (
        T.tracking(spark, tables)
        .select("year_month", category.alias("category"))
        .where(F.col("category").isNotNull())
        .groupBy("year_month", "category")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


def search_refinements(
    spark: SparkSession, tables: str, within_minutes: int = 10, base_url: str = SITE_ORIGIN
) -> DataFrame:
    """How visitors rephrase: pairs (term, next_term) of a search and the session's next search.

    Searches are distinct (session, instant, term). A search's next search is
    the session's earliest search at a strictly later instant; when several
    terms share that instant, each is a next term. A pair counts when the
    terms differ and the next search follows within ``within_minutes``.
    The look-ahead is the look-back operator run on negated time, so no
    session is gathered into one task.
    """
    from clickscope.operators import latest_before

    searches = (
        with_terms(T.tracking(spark, tables).where(F.col("session_id").isNotNull()), base_url)
        .select("session_id", F.unix_micros("at").alias("t"), "term")
        .distinct()
    )
    instants = searches.select("session_id", (-F.col("t")).alias("neg_t")).distinct()
    ahead = latest_before(instants, ["session_id"], "neg_t", "neg_t", "neg_next", strict=True).select(
        "session_id", (-F.col("neg_t")).alias("t"), (-F.col("neg_next")).alias("next_t")
    )
    following = searches.select(
        "session_id", F.col("t").alias("next_t"), F.col("term").alias("next_term")
    )
    return (
        searches.join(ahead.where(F.col("next_t").isNotNull()), on=["session_id", "t"], how="inner")
        .where(F.col("next_t") - F.col("t") <= F.lit(within_minutes * 60 * 1_000_000))
        .join(following, on=["session_id", "next_t"], how="inner")
        .where(F.col("next_term") != F.col("term"))
        .groupBy("term", "next_term")
        .agg(F.count(F.lit(1)).alias("refinements"))
    )


def search_exits(spark: SparkSession, tables: str, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Per day and term: searches, and searches after which the session had no later event.

    A search is an exit when no row of its session (over all days) has a
    later instant, so the visitor left after searching. The last instant per
    session is a grouped maximum combined map-side; the searches are joined
    to it. Rows without a session id are left out.
    """
    rows = T.tracking(spark, tables).where(F.col("session_id").isNotNull())
    last_event = rows.groupBy("session_id").agg(F.max("at").alias("last_at"))
    searches = with_terms(rows, base_url).select("year_month", "session_id", "at", "term")
    return (
        searches.join(last_event, on="session_id", how="inner")
        .groupBy("year_month", "term")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count_if(F.col("at") >= F.col("last_at")).alias("exit_searches"),
        )
    )
