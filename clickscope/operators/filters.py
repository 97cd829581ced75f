"""Row filters of the page-view table.

Each is a plain predicate on a stored column, so Catalyst pushes it into the
scan: equality on ``year_month`` prunes day folders, and string tests reach
Parquet as ``StringContains`` or ``EqualTo`` filters. String tests are literal
and case-sensitive: ``%``, ``_`` and ``.`` are ordinary characters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.config import LOCAL_OFFSET_HOURS, SITE_ORIGIN
from clickscope.functions.timekeys import local_day_bounds_key
from clickscope.functions.urls import is_search_hit


def filter_day(df: DataFrame, day: int) -> DataFrame:
    """Rows stored under day key ``day`` (one partition of the store)."""
    if day is None:
        raise ValueError("a day key is required")
    return df.where(F.col("year_month") == F.lit(int(day)))


def filter_time_range(
    df: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    offset_hours: int | None = LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """Rows with ``start < at < end``; both ends are exclusive.

    Catalyst cannot derive the day key from ``at``, so the matching range of
    ``year_month`` keys (local days of the two bounds) is added as well, which
    prunes day partitions. Pass ``offset_hours=None`` for data keyed by month.
    """
    cond = (F.col("at") > F.lit(start)) & (F.col("at") < F.lit(end))
    if offset_hours is not None:
        first = local_day_bounds_key(start, offset_hours)
        last = local_day_bounds_key(end, offset_hours)
        cond = cond & F.col("year_month").between(first, last)
    return df.where(cond)


def filter_uri_equals(df: DataFrame, uri: str) -> DataFrame:
    """Hits on exactly one URL: no trimming, case folding or query-string removal."""
    return df.where(F.col("uri") == F.lit(uri))


def filter_search_hits(df: DataFrame, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Rows whose URL contains ``{base}/s/`` anywhere."""
    return df.where(is_search_hit("uri", base_url))


def filter_user(df: DataFrame, fragment: str) -> DataFrame:
    """Rows whose user id contains ``fragment`` as a literal substring.

    ``u1`` also matches ``u10``; the empty fragment matches every non-null id.
    """
    if fragment is None:
        raise ValueError("a user-id fragment is required")
    return df.where(F.col("user_id").contains(F.lit(fragment)))


def filter_website(df: DataFrame, website_id: int) -> DataFrame:
    """One website's rows. Only an integer id is accepted; null ids never match."""
    if not isinstance(website_id, int) or isinstance(website_id, bool):
        raise TypeError("website_id must be an int")
    return df.where(F.col("website_id") == F.lit(website_id))
