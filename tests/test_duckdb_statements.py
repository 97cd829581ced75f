"""Every job that has a DuckDB statement beside its code returns the same rows.

Run over the sf0.01 tables and over the small tables with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from clickscope import streaming
from clickscope.plans import (
    approx,
    behavior,
    history,
    keywords,
    merchants,
    duckdb_statement,
    duckdb_statement_names,
    search,
    store,
    traffic,
)
from tests.compare import assert_same_rows

JOBS = {}
for module in (search, traffic, merchants, history, keywords, store, behavior, approx, streaming):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

# Streaming jobs run a whole stream per call; they get their own, smaller set of checks.
STREAMING = {
    "ingest_tracking_stream",
    "stream_search_term_counts",
    "stream_ip_hit_counts",
    "stream_website_minute_hits",
    "stream_merchant_clicks",
}
NAMES = [n for n in duckdb_statement_names() if n not in STREAMING]

# New keyword rows may take any ids that no other row has; tests of these jobs check that they do.
FREE_COLUMNS = {"append_keywords": ("id",), "merge_term_counts_into_keywords": ("id",)}


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_statement(spark, sf001, name):
    assert_same_rows(JOBS[name](spark, sf001), duckdb_statement(name), sf001, FREE_COLUMNS.get(name, ()))


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_statement_on_odd_rows(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), duckdb_statement(name), odd, FREE_COLUMNS.get(name, ()))
