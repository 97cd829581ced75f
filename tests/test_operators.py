"""Operators on small rows built here, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickscope.operators import (
    assign_new_ids,
    bipartite_components,
    filter_search_hits,
    filter_time_range,
    filter_uri_equals,
    filter_user,
    filter_website,
    latest_before,
    top_n_with_ties,
    upsert_by_key,
)
from clickscope.plans.merchants import merchant_product_clicks_of, summarize_merchant_clicks
from clickscope.plans.search import search_term_counts
from clickscope.plans.traffic import ip_hit_counts
from clickscope.schema import TRACKING

UTC = dt.timezone.utc
B = "http://shop.example"


def tracking_rows(spark, rows):
    """Page views made up for the test: dicts with any of the eight columns."""
    full = [tuple(r.get(f.name) for f in TRACKING.fields) for r in rows]
    return spark.createDataFrame(full, TRACKING)


@pytest.mark.parametrize("strict", [True, False])
def test_latest_before_matches_brute_force(spark, strict):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", "hot"]:
        n = 300 if g == "hot" else 25
        for _ in range(n):
            t = rng.randrange(0, 50_000)
            v = t if rng.random() < 0.3 else None
            rows.append((g, t, v))
    df = spark.createDataFrame(rows, "g string, t bigint, v bigint")
    out = latest_before(df, ["g"], "t", "v", "out", strict=strict, bucket_us=1000).collect()

    def expected(g, t):
        cands = [v for (g2, t2, v) in rows if g2 == g and v is not None and (t2 < t if strict else t2 <= t)]
        return max(cands) if cands else None

    got = sorted((r["g"], r["t"], r["v"], r["out"]) for r in out)
    want = sorted((g, t, v, expected(g, t)) for (g, t, v) in rows)
    assert got == want


def test_top_n_with_ties_keeps_boundary_ties(spark):
    df = spark.createDataFrame(
        [("d", "a", 5), ("d", "b", 4), ("d", "c", 4), ("d", "e", 1), ("x", "z", 1)],
        "k string, item string, n bigint",
    )
    got = sorted(tuple(r) for r in top_n_with_ties(df, ["k"], "n", 2).collect())
    assert got == [("d", "a", 5, 1), ("d", "b", 4, 2), ("d", "c", 4, 2), ("x", "z", 1, 1)]


def test_assign_new_ids_dense_and_repeatable(spark):
    df = spark.createDataFrame([(f"w{i:03d}",) for i in range(200)], "keyword string")
    numbered = [
        {r["keyword"]: r["id"] for r in assign_new_ids(rows, ["keyword"], F.lit(1000), slices=7).collect()}
        for rows in (df, df.orderBy(F.desc("keyword")))
    ]
    assert sorted(numbered[0].values()) == list(range(1001, 1201))
    assert numbered[0] == numbered[1]


def test_assign_new_ids_unique_for_many_rows(spark):
    df = spark.range(0, 50_000, numPartitions=6).select(F.concat(F.lit("phrase "), "id").alias("keyword"))
    ids = assign_new_ids(df, ["keyword"], F.lit(0))
    assert ids.agg(F.count_distinct("id"), F.min("id"), F.max("id")).first()[:] == (50_000, 1, 50_000)


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, ip in edges:
        a, b = find(("u", u)), find(("i", ip))
        if a != b:
            parent[a] = b
    groups = {}
    for u, _ in edges:
        groups.setdefault(find(("u", u)), set()).add(u)
    return {u: min(members) for members in groups.values() for u in members}


def test_bipartite_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(f"u{rng.randrange(60)}", f"ip{rng.randrange(40)}") for _ in range(70)]
    edges += [("u1000", "ipx"), ("u1001", "ipx"), ("u1001", "ipy"), ("u0999", "ipy")]
    df = spark.createDataFrame(edges, "user_id string, ip string")
    got = {r["user_id"]: r["component"] for r in bipartite_components(df, "user_id", "ip").collect()}
    assert got == union_find(edges)


def test_upsert_last_write_wins_and_is_idempotent(spark):
    t0 = dt.datetime(2025, 6, 1, tzinfo=UTC)
    current = tracking_rows(
        spark,
        [
            {"year_month": 20250601, "at": t0, "uri": "a", "referer": "r"},
            {"year_month": 20250601, "at": t0 + dt.timedelta(seconds=1), "uri": "b"},
        ],
    )
    updates = spark.createDataFrame(
        [(20250601, t0, None, 5), (20250601, t0, "old", 3), (20250602, t0 + dt.timedelta(days=1), "new", 9)],
        "year_month int, at timestamp, uri string, seq bigint",
    )
    for c in ["session_id", "user_id", "referer", "ip"]:
        updates = updates.withColumn(c, F.lit(None).cast("string"))
    updates = updates.withColumn("website_id", F.lit(None).cast("int"))
    cols = [f.name for f in TRACKING.fields]
    merged = upsert_by_key(current, updates, ["year_month", "at"], "seq", cols)
    rows = {(r["year_month"], r["at"]): r for r in merged.collect()}
    assert len(rows) == 3
    first = rows[(20250601, t0.replace(tzinfo=None))]
    assert first["uri"] is None and first["referer"] is None
    again = upsert_by_key(merged, updates, ["year_month", "at"], "seq", cols)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_filters_follow_the_literal_rules(spark):
    t0 = dt.datetime(2025, 6, 1, 0, 0, tzinfo=UTC)
    ms = dt.timedelta(milliseconds=1)
    start, end = t0, t0 + dt.timedelta(hours=1)
    df = tracking_rows(
        spark,
        [
            {"year_month": 20250601, "at": start, "user_id": "u1", "uri": f"{B}/", "website_id": 1, "ip": "a"},
            {"year_month": 20250601, "at": start + ms, "user_id": "u10", "uri": f"{B}/?x=1", "website_id": 1, "ip": "a"},
            {"year_month": 20250601, "at": end - ms, "user_id": "xu1", "uri": f"{B}/".upper(), "website_id": 1},
            {"year_month": 20250601, "at": end, "user_id": "U1", "uri": None, "website_id": 2, "ip": "a"},
            {"year_month": 20250601, "at": end, "user_id": None, "uri": f"{B}/", "website_id": None, "ip": "a"},
        ],
    )
    in_range = filter_time_range(df, start, end).count()
    assert in_range == 2
    assert filter_uri_equals(df, f"{B}/").count() == 2
    assert sorted(r[0] for r in filter_user(df, "u1").select("user_id").collect()) == ["u1", "u10", "xu1"]
    assert filter_user(df, "").count() == 4
    assert filter_user(df, "%").count() == 0
    hits = {r["ip"]: r["hits"] for r in ip_hit_counts(df, 20250601, 1).collect()}
    assert hits == {"a": 2, None: 1}
    with pytest.raises(TypeError):
        filter_website(df, "1")
    with pytest.raises(ValueError):
        ip_hit_counts(df, None, 1)
    with pytest.raises(ValueError):
        filter_user(df, None)


def test_search_counts_keep_case_and_empty_term(spark):
    t0 = dt.datetime(2024, 1, 13, 17, 0, tzinfo=UTC)
    uris = [f"/t?uri={B}/s/tv.htm", f"/t?uri={B}/s/tv+box.htm", f"/t?uri={B}/s/TV.htm", f"/t?uri={B}/s/%C4%91.htm", f"{B}/s/tv.htm"]
    df = tracking_rows(spark, [{"year_month": 20240114, "at": t0, "uri": u} for u in uris])
    assert filter_search_hits(df).count() == 5
    got = {r["term"]: r["searches"] for r in search_term_counts(df, 20240114).collect()}
    assert got == {"tv": 2, "TV": 1, "": 1}


def test_merchant_join_counts_repeated_lines(spark):
    clicks = spark.createDataFrame([("7", 3), ("8", 1)], "product_id string, clicks bigint")
    lines = spark.createDataFrame([("7",), ("7",), ("9",)], "product_id string")
    joined = merchant_product_clicks_of(clicks, lines)
    assert sorted(map(tuple, joined.collect())) == [("7", 3), ("7", 3)]
    assert tuple(summarize_merchant_clicks(joined).first()) == (2, 6)
    empty = lines.where(F.lit(False))
    assert tuple(summarize_merchant_clicks(merchant_product_clicks_of(clicks, empty)).first()) == (0, 0)


def test_bipartite_components_on_a_long_chain(spark):
    edges = []
    for i in range(40):
        edges += [(f"u{i:02d}", f"ip{i}"), (f"u{i + 1:02d}", f"ip{i}")]
    edges.reverse()
    df = spark.createDataFrame(edges, "user_id string, ip string")
    got = {r["user_id"]: r["component"] for r in bipartite_components(df, "user_id", "ip").collect()}
    assert got == {f"u{i:02d}": "u00" for i in range(41)}


def test_tagging_steps_add_one_column(spark):
    from clickscope.operators import (
        assign_day_key,
        count_hits,
        encode_search_phrases,
        extract_product_ids,
        extract_search_phrases,
        extract_search_terms,
        hash_keywords,
        label_event_times,
    )

    t0 = dt.datetime(2015, 2, 28, 17, 0, tzinfo=UTC)
    df = tracking_rows(spark, [{"year_month": 20150301, "at": t0, "uri": f"/t?uri={B}/s/Red+Widget.htm"}])
    row = label_event_times(extract_product_ids(extract_search_phrases(extract_search_terms(df)))).first()
    assert (row["term"], row["phrase"], row["product_id"], row["at_label"]) == ("Red", "red+widget", "s", "2015-3-1 0:0:0+0700")
    events = df.drop("year_month")
    assert assign_day_key(events).columns == [f.name for f in TRACKING.fields]
    assert assign_day_key(events).first()["year_month"] == 20150301
    kw = spark.createDataFrame([("red widget",)], "keyword string")
    assert tuple(encode_search_phrases(hash_keywords(kw)).first()) == ("red widget", 1232630963, "red+widget")
    assert count_hits(df.where(F.lit(False))).first()["hits"] == 0


def test_write_search_history_appends(spark, tmp_path):
    from clickscope.plans.search import write_search_history

    counts = spark.createDataFrame([("tv", 2), ("", 1)], "term string, searches bigint")
    target = str(tmp_path / "h")
    logged = dt.datetime(2025, 6, 15, 2, tzinfo=dt.timezone(dt.timedelta(hours=7)))
    assert write_search_history(counts, logged, path=target) == 2
    assert write_search_history(counts, logged, path=target) == 2
    back = spark.read.parquet(target)
    assert back.count() == 4 and back.columns == ["key_name", "key_hash", "total_count", "date_log", "web_id"]
