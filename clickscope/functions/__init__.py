"""Column expressions shared by the jobs."""

from clickscope.functions.hashing import java_string_hash
from clickscope.functions.timekeys import (
    date_key,
    day_key_to_date,
    is_valid_day_key,
    local_date,
    local_day_key,
    local_hour,
    local_time_label,
    local_wall_clock_instant,
)
from clickscope.functions.urls import (
    encode_phrase,
    has_search_term,
    is_product_click,
    is_search_hit,
    product_id,
    search_page_query,
    search_phrase,
    search_term,
)

__all__ = [
    "date_key",
    "day_key_to_date",
    "encode_phrase",
    "has_search_term",
    "is_product_click",
    "is_search_hit",
    "is_valid_day_key",
    "java_string_hash",
    "local_date",
    "local_day_key",
    "local_hour",
    "local_time_label",
    "local_wall_clock_instant",
    "product_id",
    "search_page_query",
    "search_phrase",
    "search_term",
]
