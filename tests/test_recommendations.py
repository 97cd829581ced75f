"""Product recommendations: against a plain version, and on clicks held back from learning."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from clickscope.plans import recommendations
from clickscope.plans.merchants import clicks
from clickscope.sources import tables as T


def view(user, session, product):
    return {"user_id": user, "session_id": session, "uri": f"http://shop.example/name/{product}/direct.htm"}


def page_views(spark, rows):
    return spark.createDataFrame(rows, "user_id string, session_id string, uri string")


def plain_recommendations(rows, n):
    """The same scores with dictionaries, for every visitor and every product."""
    of_user, of_session = defaultdict(set), defaultdict(set)
    for user, session, product in rows:
        if user:
            of_user[user].add(product)
        if session is not None:
            of_session[session].add(product)
    together = Counter(pair for products in of_session.values() for pair in permutations(products, 2))
    meetings = Counter()
    for (a, _), count in together.items():
        meetings[a] += count
    total = sum(meetings.values())
    affinity = {}
    for (a, b), count in together.items():
        chance = recommendations.CHANCE_SESSIONS
        affinity[a, b] = max(math.log((count + chance) / (meetings[a] * meetings[b] / total + chance)), 0.0)
    visitors = Counter(product for products in of_user.values() for product in products)
    pairs = sum(visitors.values())
    for user, own in of_user.items():
        scores = {q: math.log(visitors[q] / pairs) + sum(affinity.get((p, q), 0.0) for p in own) for q in visitors if q not in own}
        best = sorted(scores, key=lambda q: (-round(scores[q], 9), q))[:n]
        yield from ((user, rank, q, round(scores[q], 6)) for rank, q in enumerate(best, 1))


def test_equals_a_plain_version(spark):
    rng = random.Random(5)
    rows = [(f"u{rng.randrange(12)}", f"s{rng.randrange(40)}", str(int(rng.expovariate(0.2)))) for _ in range(150)]
    rows += [(None, "s1", "3"), ("", "s2", "4"), ("u1", None, "5"), ("all", "s3", "0"), *rows[:20]]
    found = recommendations.recommend_products(page_views(spark, [view(*row) for row in rows]), 5).collect()
    assert sorted((r["user_id"], r["rank"], r["product_id"], round(r["score"], 6)) for r in found) == sorted(plain_recommendations(rows, 5))


def test_no_clicks_and_a_visitor_who_has_clicked_everything(spark):
    assert recommendations.recommend_products(page_views(spark, [])).count() == 0
    rows = [view("a", "s", "1"), view("a", "s", "2"), view("b", None, "1")]
    found = recommendations.recommend_products(page_views(spark, rows)).collect()
    assert [(r["user_id"], r["rank"], r["product_id"]) for r in found] == [("b", 1, "2")]


def hits(found, later):
    return found.join(later, ["user_id", "product_id"]).count()


def most_clicked(tracking, n):
    """For each visitor, the products most visitors have clicked, without the visitor's own."""
    known = clicks(tracking).where("user_id != ''").select("user_id", "product_id").distinct()
    top = [r[0] for r in known.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(1_000).collect()]
    own = known.groupBy("user_id").agg(F.collect_set("product_id").alias("own"))
    return own.select("user_id", F.explode(F.slice(F.array_except(F.lit(top), "own"), 1, n)).alias("product_id"))


def test_beats_the_most_clicked_products_where_visitors_have_tastes(spark):
    """Made-up visitors who mostly click products of one kind; each one's last click is held back."""
    rng = random.Random(7)
    learned, later = [], []
    for user in range(400):
        kind = user % 8
        own = list({f"{kind if rng.random() < 0.8 else rng.randrange(8)}-{int(rng.expovariate(0.15))}" for _ in range(7)})
        learned += [view(f"u{user}", f"s{user}-{i % 2}", product) for i, product in enumerate(own[1:])]
        later.append((f"u{user}", own[0]))
    tracking = page_views(spark, learned)
    later = spark.createDataFrame(later, "user_id string, product_id string")
    assert hits(recommendations.recommend_products(tracking), later) > 1.5 * hits(most_clicked(tracking, 10), later)


@pytest.mark.parametrize("day", [20250620])
def test_keeps_up_with_the_most_clicked_products_on_later_days(spark, sf001, day):
    tracking = T.tracking(spark, sf001)
    before = tracking.where(F.col("year_month") <= day)
    later = clicks(tracking.where(F.col("year_month") > day)).select("user_id", "product_id").distinct()
    ours, popular = hits(recommendations.recommend_products(before), later), hits(most_clicked(before, 10), later)
    print("held-out clicks found:", ours, "by the most clicked products:", popular)
    assert ours >= 0.9 * popular > 0


def test_candidates_move_once(spark, capsys):
    """Moving them again by product would multiply the data that many clicks move."""
    recommendations.recommend_products(page_views(spark, [view("a", "s", "1"), view("a", "s", "2"), view("b", None, "1")])).explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning(user_id" in plan
    assert not re.search(r"Exchange hashpartitioning\(user_id#\w+, product_id", plan)
