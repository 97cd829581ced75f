"""Products to recommend to each known visitor, learned from everybody's clicks.

How likely a visitor is to want a product is its general popularity, raised by
every product the visitor has clicked that shares more sessions with it than
chance would bring together. The evidence of few sessions is shrunk towards
chance, so where visitors have no tastes of their own the popular products win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.plans.merchants import clicked_together, clicks
from clickscope.session import cut_lineage
from clickscope.sources import tables as T

PRODUCTS_PER_VISITOR = 10
# Products looked up for each clicked one: those with the strongest evidence.
PARTNERS = 30
# Sessions' worth of belief that two products are clicked together only by chance.
CHANCE_SESSIONS = 3.0
# Candidates that one task adds up.
TASK_CANDIDATES = 1_000_000
# Everybody is offered the most popular products not clicked yet, out of this many.
POPULAR = 1_000


def product_affinities(tracking: DataFrame, partners: int = PARTNERS, chance_sessions: float = CHANCE_SESSIONS) -> DataFrame:
    """For each product, the ``partners`` others whose shared sessions exceed chance the most.

    ``affinity`` is the log of the shared sessions over those expected if products met
    at random, given how often each meets any other; only positive values are kept.
    """
    together = cut_lineage(clicked_together(tracking))
    meetings = cut_lineage(together.groupBy("product_id").agg(F.sum("sessions").alias("meetings")))
    total = meetings.agg(F.sum("meetings")).first()[0] or 1
    others = meetings.select(F.col("product_id").alias("other_product_id"), F.col("meetings").alias("other_meetings"))
    expected = F.col("meetings") * F.col("other_meetings") / F.lit(float(total))
    lift = (F.col("sessions") + chance_sessions) / (expected + chance_sessions)
    strongest = Window.partitionBy("product_id").orderBy(F.desc("affinity"), "other_product_id")
    return (
        together.join(meetings, "product_id")
        .join(others, "other_product_id")
        .select("product_id", "other_product_id", F.log(lift).alias("affinity"))
        .where("affinity > 0")
        .withColumn("place", F.row_number().over(strongest))
        .where(F.col("place") <= partners)
        .drop("place")
    )


def recommend_products(tracking: DataFrame, n: int = PRODUCTS_PER_VISITOR) -> DataFrame:
    """The ``n`` best products for each visitor among those the visitor has not clicked.

    Visitors are the non-null, non-empty ``user_id`` values, as exact text, with at least one
    click. Returns ``user_id``, ``rank`` (from 1), ``product_id`` and ``score``, the log of the
    product's share of all (visitor, product) pairs plus the affinities of the visitor's
    products. Equal scores are ordered by product id. A visitor who has clicked nearly all of
    the ``POPULAR`` most clicked products may get fewer.
    """
    of_visitors = clicks(tracking).where("user_id is not null and user_id != '' and product_id is not null")
    clicked = cut_lineage(of_visitors.select("user_id", "product_id").distinct())
    pairs = clicked.count()
    share = F.log(F.col("visitors") / F.lit(float(max(pairs, 1))))
    popularity = cut_lineage(clicked.groupBy("product_id").agg(F.count("*").alias("visitors")).withColumn("popularity", share))
    popular = popularity.orderBy(F.desc("visitors"), "product_id").limit(POPULAR)
    ranked = [row["product_id"] for row in popular.collect()]

    candidate = F.struct("product_id", "popularity", "affinity")
    listed = F.broadcast(popular.select("product_id", F.col("product_id").alias("listed")))
    seen = clicked.join(listed, "product_id", "left").groupBy("user_id").agg(F.collect_set("listed").alias("seen"))
    unseen = F.slice(F.array_except(F.lit(ranked).cast("array<string>"), "seen"), 1, n)
    general = seen.select("user_id", F.explode(unseen).alias("product_id"), F.lit(0.0).alias("affinity"))
    general = general.join(F.broadcast(popular), "product_id").select("user_id", F.array(candidate).alias("candidates"))

    # A product's own entry has no affinity: it marks what the visitor has clicked already.
    own = popularity.select(F.col("product_id").alias("clicked"), "product_id", F.lit(None).cast("double").alias("affinity"))
    partners = product_affinities(tracking).select(F.col("product_id").alias("clicked"), F.col("other_product_id").alias("product_id"), "affinity")
    partners = own.unionByName(partners).join(popularity, "product_id").groupBy("clicked").agg(F.collect_list(candidate).alias("candidates"))
    personal = clicked.withColumnRenamed("product_id", "clicked").join(partners, "clicked").select("user_id", "candidates")

    # Candidates are many times the clicks. They move once, a list for each click, and everything
    # else about a visitor is worked out where the visitor's lists are.
    tasks = pairs * (PARTNERS + 1) // TASK_CANDIDATES + 1
    of_visitor = general.unionByName(personal).repartition(tasks, "user_id")

    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        of_visitor.select("user_id", F.inline("candidates"))
        .groupBy("user_id", "product_id")
        .agg(F.sum("affinity").alias("affinity"), F.first("popularity").alias("popularity"), F.bool_or(F.isnull("affinity")).alias("known"))
        .where(~F.col("known"))
        .withColumn("score", F.col("popularity") + F.col("affinity"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("user_id", "rank", "product_id", "score")
    )


def product_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Ten products for each known visitor, learned from the clicks of all visitors."""
    return recommend_products(T.tracking(spark, tables))
