"""Table steps that add one derived column to every row, and the plain hit count.

Each wraps a column rule of ``clickscope.functions`` so that a pipeline can
tag a whole table in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.config import LOCAL_OFFSET_HOURS, SITE_ORIGIN
from clickscope.functions import (
    encode_phrase,
    java_string_hash,
    local_day_key,
    local_time_label,
    product_id,
    search_phrase,
    search_term,
)
from clickscope.schema import EVENT_COLUMNS


def extract_search_terms(df: DataFrame, base_url: str = SITE_ORIGIN, uri: str = "uri") -> DataFrame:
    """Add ``term``: the first token of the wrapped search request, or null."""
    return df.withColumn("term", search_term(uri, base_url))


def extract_search_phrases(df: DataFrame, uri: str = "uri") -> DataFrame:
    """Add ``phrase``: the whole lower-cased query of a search-page URL, or null."""
    return df.withColumn("phrase", search_phrase(uri))


def extract_product_ids(df: DataFrame, uri: str = "uri") -> DataFrame:
    """Add ``product_id``: the second-to-last ``/`` segment of the URL, or null."""
    return df.withColumn("product_id", product_id(uri))


def hash_keywords(keywords: DataFrame, column: str = "keyword") -> DataFrame:
    """Add ``key_hash``: the signed 32-bit ``31*h + unit`` hash of ``column``."""
    return keywords.withColumn("key_hash", java_string_hash(column))


def encode_search_phrases(keywords: DataFrame, column: str = "keyword") -> DataFrame:
    """Add ``encoded``: ``column`` with every space replaced by ``+``."""
    return keywords.withColumn("encoded", encode_phrase(column))


def assign_day_key(events: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Store rows from raw events: ``year_month`` (local day of ``at``) first, then the event columns."""
    return events.select(local_day_key("at", offset_hours).alias("year_month"), *EVENT_COLUMNS)


def label_event_times(df: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Add ``at_label``: unpadded local time text such as ``2015-3-1 0:0:0+0700``."""
    return df.withColumn("at_label", local_time_label("at", offset_hours))


def count_hits(df: DataFrame) -> DataFrame:
    """One row, ``hits`` = the number of rows (0 for no rows)."""
    return df.agg(F.count(F.lit(1)).alias("hits"))
