"""Structured Streaming versions of ingest, keyed upsert and running counts."""

from clickscope.streaming.jobs import (
    current_store,
    ingest_tracking_stream,
    read_feed_stream,
    read_running_counts,
    start_ingest_stream,
    start_running_counts,
    start_upsert_changes,
    stream_ip_hit_counts,
    stream_merchant_clicks,
    stream_search_term_counts,
    stream_upsert_tracking,
    stream_website_minute_hits,
)

__all__ = [
    "current_store",
    "ingest_tracking_stream",
    "read_feed_stream",
    "read_running_counts",
    "start_ingest_stream",
    "start_running_counts",
    "start_upsert_changes",
    "stream_ip_hit_counts",
    "stream_merchant_clicks",
    "stream_search_term_counts",
    "stream_upsert_tracking",
    "stream_website_minute_hits",
]
