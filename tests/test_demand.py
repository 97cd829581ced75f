"""Queries merged over their spellings, spelling corrections, recommendations of products, and keyword loads."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickscope.plans import demand, keywords, merchants, store
from clickscope.plans import duckdb_statement
from clickscope.sources import read_id_lists
from clickscope.sources import tables as T
from tests.compare import duck_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


@pytest.mark.parametrize(
    "phrase, query",
    [
        ("Tủ+Lạnh", "tu lanh"),
        ("t%E1%BB%A7-l%E1%BA%A1nh", "tu lanh"),
        ("tu lanh", "tu lanh"),
        ("%C4%90i%E1%BB%87n", "dien"),
        ("a%FFb", "a%ffb"),
        ("a%2Bb%2Dc", "a+b c"),
        ("%e1%bb%a7%ff", "%e1%bb%a7%ff"),
        ("--x++", "x"),
        ("+", ""),
        ("50%", "50%"),
    ],
)
def test_plain_query(phrase, query):
    assert demand.plain_query(phrase) == query


def expected_demand(tables):
    sql = duckdb_statement("tag_search_phrases").replace("uri, CASE", "uri AS own, CASE")
    cut = "CASE WHEN strpos(uri, '.htm') > 0 THEN uri[:strpos(uri, '.htm') + 3] END"
    _, rows = duck_rows(f"WITH tracking AS (SELECT * REPLACE ({cut} AS uri) FROM tracking) {sql}", tables)
    searches, spellings = Counter(), defaultdict(set)
    for *_, phrase in rows:
        if phrase is not None:
            query = demand.plain_query(phrase)
            searches[query] += 1
            spellings[query].add(phrase)
    return {query: (n, len(spellings[query])) for query, n in searches.items()}


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def all_pairs(counts, factor):
    for query, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if m >= factor * n and one_apart(query, other)]
        if near:
            yield query, min(near)[1], n, -min(near)[0]


def test_spelling_suggestions_of_made_up_queries(spark):
    counts = {"laptop": 20, "loptop": 2, "lptop": 1, "laptops": 2, "xlaptop": 3, "a": 50, "b": 5, "": 90, "tivi": 40, "tiiv": 1, "🙂": 1}
    counts |= {"aaa": 30, "aaaa": 3, "đien": 1, "dien": 10, "dienx": 10}
    queries = spark.createDataFrame([(q, n, 1) for q, n in counts.items()], "query string, searches long, spellings long")
    del counts[""]
    assert sorted(map(tuple, demand.suggest_spellings(queries).collect())) == sorted(all_pairs(counts, 10))
    with pytest.raises(ValueError):
        demand.suggest_spellings(queries, 1)


@pytest.mark.parametrize("at_a_time", [1_000, 3])
def test_pairs_of_a_very_long_session(spark, at_a_time):
    rows = [("crawler", f"p{i}") for i in range(40)] * 2 + [("s", "p1"), ("s", "p2"), ("t", "p2"), ("u", "p1"), ("u", "p39")]
    found = merchants.count_pairs(spark.createDataFrame(rows, "session string, product string"), "session", "product", at_a_time)
    pairs = {(r["a"], r["b"]): r["together"] for r in found.collect()}
    assert len(pairs) == 40 * 39 // 2 and all(a < b for a, b in pairs)
    assert {pair for pair, n in pairs.items() if n == 2} == {("p1", "p2"), ("p1", "p39")}


def test_lists_with_any_line_end(spark, sf001, tmp_path):
    (tmp_path / "7.txt").write_bytes(b"1\n2\r\n2\r3\n\n x\n")
    (tmp_path / "12.txt").write_bytes(b"never clicked")
    lists = read_id_lists(spark, str(tmp_path))
    found = sorted(map(tuple, lists.collect()))
    assert found == [(7, ""), (7, " x"), (7, "1"), (7, "2"), (7, "2"), (7, "3"), (12, "never clicked")]
    clicked = merchants.product_click_counts_of(T.tracking(spark, sf001)).orderBy(F.desc("clicks")).first()[0]
    (tmp_path / "9.txt").write_text(f"{clicked}\n{clicked}\n{clicked} \n")
    report = merchants.merchant_month_report(T.tracking(spark, sf001), read_id_lists(spark, str(tmp_path)))
    rows = {r["merchant_id"]: tuple(r)[1:] for r in report.collect()}
    assert rows[12] == (1, 0, 0) and rows[9][:2] == (3, 2) and rows[9][2] > 0
    assert merchants.log_merchant_report(report) == 3


def test_filling_keyword_gaps_twice_writes_nothing_more(spark, tables, tmp_path):
    T.tracking(spark, tables).write.parquet(str(tmp_path / "tracking.parquet"))
    T.keywords(spark, tables).write.parquet(str(tmp_path / "keywords.parquet"))
    before = T.keywords(spark, tables).count()
    target = str(tmp_path / "keywords.parquet")
    first = keywords.fill_keyword_gaps(spark, str(tmp_path), target).agg(F.sum("rows_written")).first()[0]
    table = T.keywords(spark, str(tmp_path))
    assert first > 0 and table.count() == before + first
    assert table.select("id").distinct().count() == before + first
    again = keywords.fill_keyword_gaps(spark, str(tmp_path), target)
    assert again.agg(F.sum("rows_written")).first()[0] == 0


def test_nothing_to_reconcile_after_a_load_of_an_empty_table(spark, tables, tmp_path):
    T.tracking(spark, tables).write.parquet(str(tmp_path / "tracking.parquet"))
    T.keywords(spark, tables).limit(0).write.parquet(str(tmp_path / "keywords.parquet"))
    keywords.fill_keyword_gaps(spark, str(tmp_path), str(tmp_path / "keywords.parquet"))
    assert keywords.reconcile_keyword_counts(spark, str(tmp_path)).count() == 0


def test_erasing_visitors_from_both_tables(spark, tables, tmp_path):
    new = [str(tmp_path / f"{name}.parquet") for name in ("tracking", "tracking_feed")]
    removed = store.write_without_visitors(spark, tables, [" U42"], *new)
    for name, count in removed.items():
        old = T.read_table(spark, tables, name)
        assert T.read_table(spark, str(tmp_path), name).count() == old.count() - count
        assert count == old.where("lower(trim(BOTH ' \t\r\n' FROM user_id)) = 'u42'").count()
    again = [str(tmp_path / "again" / name) for name in ("store", "feed")]
    assert store.write_without_visitors(spark, str(tmp_path), ["u42"], *again) == {"tracking": 0, "tracking_feed": 0}
