"""Reusable DataFrame-to-DataFrame steps."""

from clickscope.operators.asof import latest_before
from clickscope.operators.filters import (
    filter_day,
    filter_search_hits,
    filter_time_range,
    filter_uri_equals,
    filter_user,
    filter_website,
)
from clickscope.operators.graph import bipartite_components
from clickscope.operators.ids import assign_new_ids
from clickscope.operators.tagging import (
    assign_day_key,
    count_hits,
    encode_search_phrases,
    extract_product_ids,
    extract_search_phrases,
    extract_search_terms,
    hash_keywords,
    label_event_times,
)
from clickscope.operators.topk import top_n_with_ties
from clickscope.operators.upsert import latest_per_key, upsert_by_key

__all__ = [
    "assign_day_key",
    "assign_new_ids",
    "count_hits",
    "encode_search_phrases",
    "extract_product_ids",
    "extract_search_phrases",
    "extract_search_terms",
    "hash_keywords",
    "label_event_times",
    "bipartite_components",
    "filter_day",
    "filter_search_hits",
    "filter_time_range",
    "filter_uri_equals",
    "filter_user",
    "filter_website",
    "latest_before",
    "latest_per_key",
    "top_n_with_ties",
    "upsert_by_key",
]
