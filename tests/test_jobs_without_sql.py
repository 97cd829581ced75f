"""Jobs whose result no single SQL statement states: checked against exact
figures, brute-force versions and their own laws, over the sf0.01 tables and
the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from clickscope.plans import approx, behavior, keywords, store
from clickscope.plans import duckdb_statement
from clickscope.plans.search import with_terms
from clickscope.sources import tables as T
from clickscope.sources.tables import read_table
from tests.compare import duck_rows
from tests.test_operators import union_find

TERM_SQL = duckdb_statement("tag_search_terms")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


def test_user_ip_components_match_union_find(spark, tables):
    _, edges = duck_rows(
        "SELECT DISTINCT user_id, ip FROM tracking WHERE user_id IS NOT NULL AND user_id <> '' AND ip IS NOT NULL",
        tables,
    )
    _, users = duck_rows("SELECT DISTINCT user_id FROM tracking WHERE user_id IS NOT NULL AND user_id <> ''", tables)
    expected = union_find(edges)
    expected.update({u: u for (u,) in users if u not in expected})
    got = {r["user_id"]: r["component"] for r in behavior.user_ip_components(spark, tables).collect()}
    assert got == expected


def test_approx_distinct_users_within_bounds(spark, tables):
    _, exact = duck_rows(
        "SELECT year_month, website_id, count(*), count(DISTINCT user_id) FROM tracking GROUP BY ALL", tables
    )
    exact = {(r[0], r[1]): (r[2], r[3]) for r in exact}
    got = approx.approx_distinct_users_per_website_day(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        hits, users = exact[(r["year_month"], r["website_id"])]
        assert r["hits"] == hits
        assert abs(r["users_est"] - users) <= 0.05 * users
        assert (r["users_est"] == 0) == (users == 0)


def test_approx_distinct_ips_per_term_within_bounds(spark, tables):
    _, exact = duck_rows(
        f"SELECT year_month, term, count(*), count(DISTINCT ip) FROM ({TERM_SQL.replace('uri, ', 'uri, ip, ', 1)}) "
        "WHERE term IS NOT NULL GROUP BY ALL",
        tables,
    )
    exact = {(r[0], r[1]): (r[2], r[3]) for r in exact}
    got = approx.approx_distinct_ips_per_term(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        searches, ips = exact[(r["year_month"], r["term"])]
        assert r["searches"] == searches
        assert abs(r["ips_est"] - ips) <= 0.05 * ips


def test_approx_distinct_ips_of_terms_with_many_addresses(spark, sf001, tmp_path):
    searches = with_terms(T.tracking(spark, sf001)).dropDuplicates(["term"]).drop("term", "ip").orderBy("uri").limit(60)
    hits = spark.range(5_000, numPartitions=4).crossJoin(F.broadcast(searches)).withColumn("ip", F.concat("id", "uri"))
    hits.drop("id").write.parquet(str(tmp_path / "tracking.parquet"))
    found = approx.approx_distinct_ips_per_term(spark, str(tmp_path)).collect()
    errors = [r["ips_est"] / 5_000 - 1 for r in found]
    assert len(errors) == 60 and max(map(abs, errors)) <= 0.05
    assert sum(e * e for e in errors) / 60 < 0.011**2  # 5% are then at least 4.5 standard deviations


def test_approx_ip_hit_quantiles_within_rank_error(spark, tables):
    _, rows = duck_rows(
        "SELECT year_month, website_id, list(n ORDER BY n) FROM (SELECT year_month, website_id, ip, count(*) AS n "
        "FROM tracking WHERE website_id IS NOT NULL AND ip IS NOT NULL GROUP BY ALL) GROUP BY ALL",
        tables,
    )
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = approx.approx_ip_hit_quantiles(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        hits = exact[(r["year_month"], r["website_id"])]
        n = len(hits)
        assert r["ips"] == n
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, h in enumerate(hits) if h == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_top_terms_within_bounds(spark, tables):
    _, counts = duck_rows(
        f"SELECT term, count(*) FROM ({TERM_SQL}) WHERE term IS NOT NULL GROUP BY term", tables
    )
    exact = dict(counts)
    total = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = {r["term"]: r["searches_est"] for r in approx.approx_top_search_terms(spark, tables).collect()}
    assert len(got) == 20
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.001 * total
        assert exact[term] >= twentieth - 0.002 * total
    for term, n in exact.items():
        if n > twentieth + 0.002 * total:
            assert term in got


def test_upsert_tracking_laws(spark, tables):
    merged = store.upsert_tracking(spark, tables)
    assert merged.groupBy("year_month", "at").count().where("count > 1").count() == 0
    _, feed_rows = duck_rows(
        duckdb_statement("ingest_tracking_batch").replace('SELECT ', 'SELECT seq, ', 1), tables
    )
    latest = {}
    for r in feed_rows:
        key = (r[1], r[2])
        if key not in latest or r[0] > latest[key][0]:
            latest[key] = r
    got = {(r["year_month"], r["at"]): tuple(r) for r in merged.collect()}
    for (day, at), r in latest.items():
        row = got.get((day, _utc_naive(at)))
        assert row is not None
        assert row[2:] == tuple(r[3:])
    _, stored_keys = duck_rows('SELECT count(*) FROM (SELECT DISTINCT year_month, "at" FROM tracking)', tables)
    assert merged.count() >= stored_keys[0][0]


def _utc_naive(ts):
    import datetime as dt

    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_append_keywords_ids_are_new_and_distinct(spark, tables):
    rows = keywords.append_keywords(spark, tables).collect()
    _, top = duck_rows("SELECT max(id) FROM keywords", tables)
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids)) and min(ids) > top[0][0]


def test_merged_keywords_keep_their_ids_and_get_new_ones(spark, tables):
    ids = [r["id"] for r in keywords.merge_term_counts_into_keywords(spark, tables).collect()]
    _, old = duck_rows("SELECT id FROM keywords", tables)
    old = {row[0] for row in old}
    assert len(ids) == len(set(ids)) and old <= set(ids)
    assert all(i > max(old) for i in set(ids) - old)


def test_crawler_scores_flag_the_crawler(spark, tables):
    scores = behavior.crawler_ip_detection(spark, tables)
    top = scores.orderBy(F.col("crawler_score").desc()).first()
    assert top["ip"] == "198.51.100.23" and top["is_crawler"]
    assert scores.where((F.col("crawler_score") < 0) | (F.col("crawler_score") > 1)).count() == 0


def test_forecast_beats_the_zero_forecast_on_a_held_out_week(spark, tables):
    import datetime as dt

    from clickscope.functions import date_key

    daily = behavior.daily_term_counts(spark, tables)
    last = daily.agg(F.max("d")).first()[0]
    cut = last - dt.timedelta(days=7)
    forecast = behavior.forecast_daily_counts(daily.where(F.col("d") <= F.lit(cut)), 7)
    held_out = daily.where(F.col("d") > F.lit(cut)).select("term", date_key(F.col("d")).alias("forecast_day"), "searches")
    both = forecast.join(held_out, ["term", "forecast_day"], "full_outer").fillna(0, ["searches", "forecast_searches"])
    err = both.agg(
        F.sum(F.abs(F.col("forecast_searches") - F.col("searches"))).alias("forecast"),
        F.sum("searches").alias("zero"),
    ).first()
    assert err["forecast"] < 0.7 * err["zero"]


def test_term_demand_forecast_shape(spark, tables):
    fc = behavior.term_demand_forecast(spark, tables)
    per_term = fc.groupBy("term").agg(F.count("*").alias("n"), F.min("forecast_searches").alias("lo"))
    assert per_term.where("n <> 7 OR lo < 0").count() == 0
    assert fc.select("forecast_day").distinct().count() == 7
    busiest = fc.groupBy("term").agg(F.sum("forecast_searches").alias("s")).orderBy(F.col("s").desc()).first()
    assert busiest["term"] == "tai"


def test_day_scoped_merge_equals_full_merge_on_a_keyed_store(spark, tables):
    from tests.compare import normalized

    feed = store.keyed_feed(read_table(spark, tables, "tracking_feed"))
    first, second = feed.where(F.col("seq") % 2 == 0), feed.where(F.col("seq") % 2 == 1)
    keyed = store.merge_into_store(read_table(spark, tables, "tracking"), first)
    full = store.merge_into_store(keyed, second)
    scoped = store.merge_into_store(keyed, second, store_is_keyed=True)
    key_counts = lambda df: sorted(map(tuple, df.groupBy("year_month", "at").count().collect()))
    assert key_counts(scoped) == key_counts(full)
    fed = second.select("year_month", "at").distinct()
    on_fed = lambda df: normalized(map(tuple, df.join(fed, ["year_month", "at"], "left_semi").collect()))
    assert on_fed(scoped) == on_fed(full)
