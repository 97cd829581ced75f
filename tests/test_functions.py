"""Column rules on hand-picked edge cases, and property tests against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickscope.functions import (
    encode_phrase,
    is_valid_day_key,
    java_string_hash,
    local_day_key,
    local_hour,
    local_time_label,
    product_id,
    search_phrase,
    search_term,
)

B = "http://shop.example"
UTC = dt.timezone.utc


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


TERM_CASES = [
    (f"/t?uri={B}/s/iphone.htm", "iphone"),
    (f"/t?uri={B}/s/Red+Widget.htm", "Red"),
    (f"/t?uri={B}/s/cat-12/tv.htm", "cat"),
    (f"/t?uri={B}/s/m%C3%A1y.htm", "m"),
    (f"/t?uri={B}/s/%C4%91en.htm", ""),
    (f"/t?uri={B}/s/a_b c?d#e=1", "a_b c?d#e"),
    (f"uri={B}/s/aburi={B}/s/cd", "ab"),
    (f"{B}/s/tv.htm", None),
    (f"/t?uri={B}/s/", None),
    (f"/t?uri={B}/s/+-.", None),
    (f"/t?uri=https://m.shop.example/s/tv.htm", None),
    (None, None),
]


def test_search_term_edge_cases(spark):
    got = one_column(spark, [c[0] for c in TERM_CASES], "s string", search_term("s"))
    assert got == [c[1] for c in TERM_CASES]


PHRASE_CASES = [
    (B, None),
    (f"{B}/s/Red+Widget.htm", "red+widget"),
    (f"{B}/s/cat-12/tv/brand/page-2.htm", "tv"),
    (f"{B}/s/cat-/tv.htm", "tv"),
    (f"{B}/s/cat-1/cat-2/tv.htm", "cat-2"),
    (f"{B}/s/CAT-1/tv.htm", "cat-1"),
    (f"{B}/s/cat-12.htm", "cat-12"),
    (f"{B}/s/a/s/b.htm", "b"),
    (f"{B}/s/ĐIỆN.htm", "điện"),
    (f"{B}/s/.htm", ""),
    (f"{B}/s/tv.html", None),
    (f"{B}/s/tv.htm?p=2", None),
    (f"{B}/s/tv.htm\n", None),
    (None, None),
]


def test_search_phrase_edge_cases(spark):
    got = one_column(spark, [c[0] for c in PHRASE_CASES], "s string", search_phrase("s"))
    assert got == [c[1] for c in PHRASE_CASES]


PRODUCT_CASES = [
    (f"{B}/desk-fan/1234567890123456789/direct.htm", "1234567890123456789"),
    (f"{B}/desk-fan/007/direct.htm//", "007"),
    (B, ""),
    ("direct.htm", None),
    ("///", None),
    (None, None),
]


def test_product_id_edge_cases(spark):
    got = one_column(spark, [c[0] for c in PRODUCT_CASES], "s string", product_id("s"))
    assert got == [c[1] for c in PRODUCT_CASES]


HASH_CASES = [
    ("", 0),
    ("hello", 99162322),
    ("Aa", 2112),
    ("BB", 2112),
    ("polygenelubricants", -2147483648),
    ("đ", 273),
    ("😀", 1772899),
    (None, None),
]


def test_java_string_hash_edge_cases(spark):
    got = one_column(spark, [c[0] for c in HASH_CASES], "s string", java_string_hash("s"))
    assert got == [c[1] for c in HASH_CASES]


def python_hash(text: str) -> int:
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30))
def test_java_string_hash_matches_python(spark, texts):
    got = one_column(spark, texts, "s string", java_string_hash("s"))
    assert got == [python_hash(t) for t in texts]


DELIMS = set(",^*/+-&=<>%(){};.")


def python_term(uri):
    marker = f"uri={B}/s/"
    if uri is None or marker not in uri:
        return None
    tail = uri.split(marker)[1]
    if all(ch in DELIMS for ch in tail):
        return None
    out = ""
    for ch in tail:
        if ch in DELIMS:
            break
        out += ch
    return out


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.builds(
                lambda a, b: a + f"uri={B}/s/" + b,
                st.text(alphabet="ab/?=&", max_size=6),
                st.text(alphabet="ab +-.%,_?#(đ", max_size=12),
            ),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_search_term_matches_python(spark, uris):
    got = one_column(spark, uris, "s string", search_term("s"))
    assert got == [python_term(u) for u in uris]


TIME_CASES = [
    (dt.datetime(2015, 7, 13, 16, 59, 59, 999000, tzinfo=UTC), 20150713, "2015-7-13 23:59:59+0700", 23),
    (dt.datetime(2015, 7, 13, 17, 0, tzinfo=UTC), 20150714, "2015-7-14 0:0:0+0700", 0),
    (dt.datetime(2015, 12, 31, 17, 0, tzinfo=UTC), 20160101, "2016-1-1 0:0:0+0700", 0),
    (dt.datetime(2015, 2, 28, 17, 0, tzinfo=UTC), 20150301, "2015-3-1 0:0:0+0700", 0),
    (dt.datetime(2015, 3, 31, 16, 59, 59, 999000, tzinfo=UTC), 20150331, "2015-3-31 23:59:59+0700", 23),
    (dt.datetime(2015, 3, 7, 19, 30, tzinfo=UTC), 20150308, "2015-3-8 2:30:0+0700", 2),
    (None, None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Ho_Chi_Minh"])
def test_local_keys_ignore_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in TIME_CASES], "at timestamp")
        rows = df.select(local_day_key("at"), local_time_label("at"), local_hour("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [c[1:] for c in TIME_CASES]


def test_valid_day_keys(spark):
    keys = [20250631, 202506, 20240229, 20230229, 20251231, None, 0, -5, 99991231, 2025061]
    got = one_column(spark, keys, "k int", is_valid_day_key("k"))
    assert got == [False, False, True, False, True, False, False, False, True, False]


def test_encode_phrase(spark):
    got = one_column(spark, ["red widget", " a  b&c\t", None], "s string", encode_phrase("s"))
    assert got == ["red+widget", "+a++b&c\t", None]


_JAVA_DOT = "[^\n\r\x85\u2028\u2029]"
_PAGE = re.compile(rf"{_JAVA_DOT}*/s/({_JAVA_DOT}*)\.htm")


def python_phrase(uri):
    if uri is None:
        return None
    m = _PAGE.fullmatch(uri)
    if not m:
        return None
    return re.sub(r"^cat-[0-9]*/", "", m.group(1)).split("/")[0].lower()


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.lists(
                st.sampled_from(["/s/", ".htm", "cat-", "12", "/", "s", "a", "Đ", "\n", "\r", " ", "?p=1", "+"]),
                max_size=8,
            ).map("".join),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_search_phrase_matches_java_regex(spark, uris):
    got = one_column(spark, uris, "s string", search_phrase("s"))
    assert got == [python_phrase(u) for u in uris]


def test_day_key_where_the_session_zone_skips_a_day(spark):
    # Apia had no 30 December 2011; the site's own day must not depend on it.
    before = spark.conf.get("spark.sql.session.timeZone")
    at = spark.sql("select timestamp_seconds(1325203200) as at")  # 2011-12-30 00:00 UTC
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
        assert at.select(local_day_key("at")).first()[0] == 20111230
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
