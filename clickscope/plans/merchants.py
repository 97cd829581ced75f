"""Product clicks and merchants' product lists.

A click is a page view whose URL ends with ``/direct.htm``; its product id is
the second-to-last ``/`` segment. Clicks are always counted per product
*before* any join with a merchant's list, so a product that gets a large share
of all clicks is one row by the time it meets the list, and the join is on
aggregated rows. The join itself is left to Spark: adaptive execution
broadcasts the list when it proves small at run time and otherwise shuffles
both sides.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions import is_product_click, product_id
from clickscope.operators import filter_day, filter_time_range, top_n_with_ties
from clickscope.plans.behavior import search_click_attribution
from clickscope.session import cut_lineage
from clickscope.sources import tables as T

log = logging.getLogger("clickscope")

DEFAULT_DAY = 20250614
DEFAULT_MERCHANT = 1
MONTH = (
    dt.datetime.fromisoformat("2025-06-01T00:00:00+07:00"),
    dt.datetime.fromisoformat("2025-06-30T23:59:59+07:00"),
)

# Sessions with more products are paired in parts of about this many, each pair of parts by itself.
PRODUCTS_AT_A_TIME = 1_000

# White space removed when auditing list lines: space, tab, CR, LF.
_LINE_SPACE = " \t\r\n"


def clicks(tracking: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Product clicks with their ``product_id``.

    ``predicate`` says which rows are clicks; by default, URLs ending with
    ``/direct.htm``.
    """
    is_click = is_product_click("uri") if predicate is None else predicate
    return tracking.where(is_click).withColumn("product_id", product_id("uri"))


def product_click_counts_of(
    tracking: DataFrame, group_by: list[str] | None = None, predicate: Column | None = None
) -> DataFrame:
    """Clicks per ``group_by`` + product id."""
    return (
        clicks(tracking, predicate)
        .groupBy(*(group_by or []), "product_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def product_click_counts(spark: SparkSession, tables: str, day: int = DEFAULT_DAY) -> DataFrame:
    """Clicks per product on one day, as the merchant job counts them before its join."""
    return product_click_counts_of(filter_day(T.tracking(spark, tables), day))


def product_clicks_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per product and day for the whole store."""
    return product_click_counts_of(T.tracking(spark, tables), ["year_month"])


def merchant_lines(merchant_products: DataFrame, merchant_id: int) -> DataFrame:
    """One merchant's list lines, raw: neither trimmed nor deduplicated."""
    return merchant_products.where(F.col("merchant_id") == F.lit(merchant_id)).select("product_id")


def merchant_product_clicks_of(click_counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per-product clicks joined with list lines by exact text; a line listed k times gives k rows."""
    return click_counts.join(lines, on="product_id", how="inner").select("product_id", "clicks")


def merchant_product_clicks(
    spark: SparkSession, tables: str, merchant_id: int = DEFAULT_MERCHANT
) -> DataFrame:
    """Clicks (all days) on each line of one merchant's product list."""
    counts = product_click_counts_of(T.tracking(spark, tables))
    return merchant_product_clicks_of(counts, merchant_lines(T.merchant_products(spark, tables), merchant_id))


def summarize_merchant_clicks(joined: DataFrame) -> DataFrame:
    """One row: joined rows (``matched_products``) and their clicks; 0 and 0 when none."""
    return joined.agg(
        F.count(F.lit(1)).alias("matched_products"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("total_clicks"),
    )


def merchant_click_summary(
    spark: SparkSession, tables: str, merchant_id: int = DEFAULT_MERCHANT
) -> DataFrame:
    """One merchant's headline figures from the merchant join."""
    return summarize_merchant_clicks(merchant_product_clicks(spark, tables, merchant_id))


def report_merchant_summary(summary: DataFrame, merchant_id: int) -> tuple[int, int]:
    """Log the two figures of a merchant summary and return them."""
    row = summary.first()
    log.info(
        "merchant %s: %s listed products clicked, %s clicks",
        merchant_id,
        row["matched_products"],
        row["total_clicks"],
    )
    return row["matched_products"], row["total_clicks"]


def merchant_clicks_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Every merchant's daily figures: joined list lines and their clicks per day."""
    counts = product_click_counts_of(T.tracking(spark, tables), ["year_month"])
    lines = T.merchant_products(spark, tables)
    return (
        counts.join(lines, on="product_id", how="inner")
        .groupBy("year_month", "merchant_id")
        .agg(F.count(F.lit(1)).alias("matched_products"), F.sum("clicks").cast("bigint").alias("total_clicks"))
    )


def clicked_ids(tracking: DataFrame) -> DataFrame:
    """Distinct product ids that received at least one click."""
    return clicks(tracking).select("product_id").distinct()


def merchant_products_never_clicked(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct list lines (per merchant) that equal no clicked product id."""
    lines = T.merchant_products(spark, tables).distinct()
    never = lines.join(clicked_ids(T.tracking(spark, tables)), on="product_id", how="left_anti")
    return never.select("merchant_id", "product_id")


def merchant_list_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per merchant: lines, distinct lines, blank, padded and non-numeric lines, unknown ids."""
    lines = T.merchant_products(spark, tables).withColumn(
        "_trimmed", F.trim(F.col("product_id"), F.lit(_LINE_SPACE))
    )
    numeric = F.col("_trimmed").rlike(r"\A[0-9]+\z")
    figures = lines.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("distinct_lines"),
        F.count_if(F.col("_trimmed") == "").alias("blank_lines"),
        F.count_if(F.col("product_id") != F.col("_trimmed")).alias("padded_lines"),
        F.count_if((F.col("_trimmed") != "") & ~numeric).alias("non_numeric_lines"),
    )
    unknown = (
        lines.where(numeric)
        .select("merchant_id", F.col("_trimmed").alias("product_id"))
        .distinct()
        .join(clicked_ids(T.tracking(spark, tables)), on="product_id", how="left_anti")
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("unknown_ids"))
    )
    return figures.join(unknown, on="merchant_id", how="left").select(
        "merchant_id",
        "lines",
        "distinct_lines",
        "blank_lines",
        "padded_lines",
        "non_numeric_lines",
        F.coalesce("unknown_ids", F.lit(0)).cast("bigint").alias("unknown_ids"),
    )


def tag_product_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every page view with the product id of its URL (second-to-last segment) or null."""
    return T.tracking(spark, tables).select("year_month", "at", "uri", product_id("uri").alias("product_id"))


def merchant_month_report(
    tracking: DataFrame, lists: DataFrame, start: dt.datetime = MONTH[0], end: dt.datetime = MONTH[1]
) -> DataFrame:
    """Every merchant's list lines, those that equal a clicked product, and the clicks of these.

    ``lists`` has the lines of all merchants' lists (``merchant_id``, ``product_id``; see
    ``sources.read_id_lists``); a repeated line counts each time. Both times are exclusive.
    Merchants without clicks get zeros.
    """
    counts = product_click_counts_of(filter_time_range(tracking, start, end))
    return (
        lists.join(counts, "product_id", "left")
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("list_lines"),
            F.count("clicks").alias("matched_products"),
            F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("total_clicks"),
        )
    )


def log_merchant_report(report: DataFrame) -> int:
    """Log one line per merchant; returns how many there are."""
    merchants = 0
    for row in report.orderBy("merchant_id").toLocalIterator():
        log.info("merchant %s: %s of %s listed products clicked, %s clicks", row[0], row[2], row[1], row[3])
        merchants += 1
    return merchants


def count_pairs(items: DataFrame, group: str, item: str, at_a_time: int = PRODUCTS_AT_A_TIME) -> DataFrame:
    """In how many groups each two different items occur together: ``a`` < ``b`` and ``together``.

    A group of n items has n * n / 2 pairs, too many for one task where a crawler has seen the
    whole shop. So the items of a large group are dealt into parts, and each two parts meet
    in a join key of their own.
    """
    known = cut_lineage(items.select(group, item).distinct())
    sizes = known.groupBy(group).agg(F.ceil(F.count("*") / at_a_time).cast("int").alias("parts"))
    sized = cut_lineage(known.join(cut_lineage(sizes), group).withColumn("part", F.pmod(F.xxhash64(item), "parts")))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - F.lit(1).cast("bigint")))
    left = sized.select(group, F.col(item).alias("a"), F.col("part").alias("a_part"), every.alias("b_part"))
    right = sized.select(group, F.col(item).alias("b"), F.col("part").alias("b_part"), every.alias("a_part"))
    pairs = left.join(right, [group, "a_part", "b_part"]).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("together"))


def clicked_together(tracking: DataFrame) -> DataFrame:
    """For every two products clicked in the same sessions, the number of these; both ways round."""
    known = clicks(tracking).where("session_id is not null")
    pairs = count_pairs(known, "session_id", "product_id")
    ways = F.array(F.struct(F.col("a").alias("p"), F.col("b").alias("q")), F.struct(F.col("b").alias("p"), F.col("a").alias("q")))
    return pairs.select(F.explode(ways).alias("way"), F.col("together").alias("sessions")).select(
        F.col("way.p").alias("product_id"), F.col("way.q").alias("other_product_id"), "sessions"
    )


def also_clicked_products(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """For each product, the ``top`` others clicked in most of the same sessions, ties kept."""
    return top_n_with_ties(clicked_together(T.tracking(spark, tables)), ["product_id"], "sessions", top)


def merchant_search_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Per merchant, the search terms that led to clicks on listed products, with these clicks.

    Clicks are credited to terms as in ``search_click_attribution``. A product that a merchant
    lists several times counts once; one that several merchants list counts for each.
    """
    listed = T.merchant_products(spark, tables).distinct()
    return (
        search_click_attribution(spark, tables)
        .join(listed, "product_id")
        .groupBy("merchant_id", "term")
        .agg(F.sum("clicks").cast("bigint").alias("clicks"))
    )
