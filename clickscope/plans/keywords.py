"""The keyword table: hashes, URL forms, audits, bulk loads, corrections and merges.

Rows are ``(id, year_month_date, keyword, hash_value, count)``; ``keyword`` is a
search phrase in URL form (``tai+nghe``). Corrections and merges produce the
*whole* new table, to be written as a new version and never over the table
being read. New rows get dense ids after the current maximum, assigned in
parallel (``operators.assign_new_ids``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickscope.functions import encode_phrase, is_valid_day_key, java_string_hash, search_phrase
from clickscope.operators import assign_new_ids, filter_day, latest_per_key
from clickscope.schema import KEYWORD_COLUMNS
from clickscope.session import cut_lineage, work_folder
from clickscope.sources import tables as T
from clickscope.sources.sinks import append_rows, write_new_version

DEFAULT_DAY = 20250614
DEFAULT_READ_DAY = 20250315

_VALUES = ["year_month_date", "keyword", "hash_value", "count"]


def hash_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Every keyword row with the 32-bit hash of its keyword text (stored hash ignored)."""
    return T.keywords(spark, tables).select("id", "keyword", java_string_hash("keyword").alias("key_hash"))


def encode_search_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Every keyword row with its URL form: each space becomes ``+``, nothing else changes."""
    return T.keywords(spark, tables).select("id", "keyword", encode_phrase("keyword").alias("encoded"))


def keyword_hash_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose stored hash is missing or differs from the hash of their keyword."""
    return (
        T.keywords(spark, tables)
        .where(F.col("keyword").isNotNull())
        .select("id", "keyword", "hash_value", java_string_hash("keyword").alias("expected_hash"))
        .where(~F.col("hash_value").eqNullSafe(F.col("expected_hash")))
    )


def keyword_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: rows, distinct keywords, total searches (0 when all null), rows without a count."""
    return (
        T.keywords(spark, tables)
        .groupBy("year_month_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("keyword").alias("distinct_keywords"),
            F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_count"),
            F.count_if(F.col("count").isNull()).alias("null_counts"),
        )
    )


def day_phrase_counts(tracking: DataFrame, day: int, materialize: bool = False) -> DataFrame:
    """One day's search phrases: ``(keyword, hash_value, count)``, one row per distinct phrase.

    With ``materialize`` the counts (one row per phrase of one day) are
    checkpointed, so the jobs that use them several times - the update, the
    insert and the two passes of id numbering - scan the day once.
    """
    counts = (
        filter_day(tracking, day)
        .select(search_phrase("uri").alias("keyword"))
        .where(F.col("keyword").isNotNull())
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("hash_value", java_string_hash("keyword"))
    )
    return cut_lineage(counts) if materialize else counts


def _max_id(keywords: DataFrame):
    """The largest existing id (0 for an empty table), as a scalar subquery."""
    return F.coalesce(keywords.select(F.max("id")).scalar(), F.lit(0).cast("bigint"))


def new_keyword_rows(keywords: DataFrame, counts: DataFrame, day: int) -> DataFrame:
    """Keyword rows for ``counts`` on ``day`` with fresh ids after the table's largest."""
    rows = counts.withColumn("year_month_date", F.lit(day).cast("int"))
    return assign_new_ids(rows, ["keyword"], _max_id(keywords)).select(*KEYWORD_COLUMNS)


def append_keywords(spark: SparkSession, tables: str, day: int = DEFAULT_DAY) -> DataFrame:
    """The rows a bulk load of ``day``'s phrase counts adds to the keyword table."""
    keywords = T.keywords(spark, tables)
    counts = day_phrase_counts(T.tracking(spark, tables), day, materialize=True)
    return new_keyword_rows(keywords, counts, day)


def append_keywords_to(rows: DataFrame, fmt: str = "parquet", path: str | None = None, options=None) -> int:
    """Append new keyword rows to the table (files or JDBC); returns the rows written."""
    return append_rows(rows, fmt=fmt, path=path, options=options)


def apply_keyword_changes(keywords: DataFrame, changes: DataFrame) -> DataFrame:
    """The keyword table after applying, per id, the change with the highest change_seq.

    The four value columns are replaced even by nulls; ids without a change and
    changes for unknown ids leave the table as it is. The latest change per id
    is an aggregate combined map-side, and the join keeps one row per table
    row.
    """
    latest = latest_per_key(changes.select("id", "change_seq", *_VALUES), ["id"], "change_seq").select(
        "id", *[F.col(c).alias(f"_new_{c}") for c in _VALUES], F.lit(True).alias("_changed")
    )
    joined = keywords.join(latest, on="id", how="left")
    changed = F.col("_changed").isNotNull()
    return joined.select(
        "id", *[F.when(changed, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in _VALUES]
    )


def update_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """The whole keyword table after the batch of corrections in ``keyword_changes``."""
    return apply_keyword_changes(T.keywords(spark, tables), T.keyword_changes(spark, tables))


def merge_counts_marked(keywords: DataFrame, counts: DataFrame, day: int) -> DataFrame:
    """Upsert one day's phrase counts; ``_action`` is ``kept``, ``updated`` or ``inserted``.

    Rows of ``day`` whose keyword equals a phrase take its count and hash (all
    such rows, if repeated); other rows are unchanged; phrases with no row on
    ``day`` are inserted with new ids.
    """
    fresh = counts.select(
        F.lit(day).cast("int").alias("year_month_date"),
        "keyword",
        F.col("hash_value").alias("_new_hash"),
        F.col("count").alias("_new_count"),
    )
    matched = F.col("_new_count").isNotNull()
    existing = keywords.join(fresh, on=["year_month_date", "keyword"], how="left").select(
        "id",
        "year_month_date",
        "keyword",
        F.when(matched, F.col("_new_hash")).otherwise(F.col("hash_value")).alias("hash_value"),
        F.when(matched, F.col("_new_count")).otherwise(F.col("count")).alias("count"),
        F.when(matched, F.lit("updated")).otherwise(F.lit("kept")).alias("_action"),
    )
    missing = counts.join(
        keywords.where(F.col("year_month_date") == F.lit(day)).select("keyword"),
        on="keyword",
        how="left_anti",
    )
    inserted = new_keyword_rows(keywords, missing, day).withColumn("_action", F.lit("inserted"))
    return existing.unionByName(inserted)


def merge_term_counts_into_keywords(spark: SparkSession, tables: str, day: int = DEFAULT_DAY) -> DataFrame:
    """The whole keyword table after upserting ``day``'s search-phrase counts."""
    keywords = T.keywords(spark, tables)
    counts = day_phrase_counts(T.tracking(spark, tables), day, materialize=True)
    return merge_counts_marked(keywords, counts, day).drop("_action")


def write_merged_keywords(marked: DataFrame, path: str) -> dict[str, int]:
    """Write a merge result (from ``merge_counts_marked``) as a new table version.

    Returns the rows updated and inserted, observed while writing.
    """
    observation = Observation("keyword_merge")
    observed = marked.observe(
        observation,
        F.count_if(F.col("_action") == "updated").alias("updated"),
        F.count_if(F.col("_action") == "inserted").alias("inserted"),
    )
    write_new_version(observed.drop("_action"), path)
    figures = observation.get
    return {"updated": int(figures["updated"]), "inserted": int(figures["inserted"])}


def read_keywords_for_day(
    spark: SparkSession, tables: str, day: int = DEFAULT_READ_DAY, keyword: str | None = None
) -> DataFrame:
    """One day's keyword rows, optionally for one keyword, with bound parameter values.

    The values travel as named parameters of the SQL statement, never as
    text inside it; Spark pushes the equalities into the scan.
    """
    query = "SELECT id, year_month_date, keyword, hash_value, count FROM {kw} WHERE year_month_date = :day"
    args: dict[str, object] = {"day": int(day)}
    if keyword is not None:
        query += " AND keyword = :keyword"
        args["keyword"] = keyword
    return spark.sql(query, args=args, kw=T.keywords(spark, tables))


def phrase_counts_by_day(tracking: DataFrame) -> DataFrame:
    """Page views per stored day and search phrase: ``year_month_date``, ``keyword``, ``searches``.

    Keys that are no calendar day are left out.
    """
    rows = tracking.where(is_valid_day_key("year_month")).select(
        F.col("year_month").alias("year_month_date"), search_phrase("uri").alias("keyword")
    )
    return rows.where("keyword is not null").groupBy("year_month_date", "keyword").agg(F.count("*").alias("searches"))


def missing_keyword_rows(counts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Keyword rows, with new ids, for each day's phrases that the table has no row for.

    Texts are compared as they are: case and spaces matter. An existing row with another
    count is left alone.
    """
    missing = cut_lineage(counts.join(keywords.select("year_month_date", "keyword"), ["year_month_date", "keyword"], "left_anti"))
    rows = missing.select("year_month_date", "keyword", java_string_hash("keyword").alias("hash_value"), F.col("searches").alias("count"))
    return assign_new_ids(rows, ["year_month_date", "keyword"], _max_id(keywords)).select(*KEYWORD_COLUMNS)


def fill_keyword_gaps(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Append the phrase counts that the keyword table lacks on any day, and report each day.

    The rows go to ``target``, normally the keyword table's own folder, where a second run then
    finds nothing to add; by default they are written to a work folder. Returns per day with
    phrases: its ``phrases``, the table's rows of the day before the run, and the rows written.
    """
    keywords = T.keywords(spark, tables)
    counts = cut_lineage(phrase_counts_by_day(T.tracking(spark, tables)))
    before = cut_lineage(keywords.groupBy("year_month_date").agg(F.count("*").alias("rows_before")))
    new_rows = cut_lineage(missing_keyword_rows(counts, keywords))
    append_rows(new_rows, path=target or f"{work_folder(spark, 'keyword-gaps')}/keywords")
    written = new_rows.groupBy("year_month_date").agg(F.count("*").alias("rows_written"))
    days = counts.groupBy("year_month_date").agg(F.count("*").alias("phrases"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return (
        days.join(before, "year_month_date", "left")
        .join(written, "year_month_date", "left")
        .select("year_month_date", "phrases", zero("rows_before"), zero("rows_written"))
    )


def reconcile_keyword_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Phrases of a day whose page views and keyword rows do not agree.

    They agree when the table has one row for the phrase, with the number of page views as
    its count. Only days with page views are compared, and only rows with a keyword.
    """
    tracking = T.tracking(spark, tables)
    days = tracking.where(is_valid_day_key("year_month")).select(F.col("year_month").alias("year_month_date")).distinct()
    stored = (
        T.keywords(spark, tables)
        .where("keyword is not null")
        .groupBy("year_month_date", "keyword")
        .agg(F.count("*").alias("stored_rows"), F.sum("count").alias("stored_count"))
        .join(days, "year_month_date", "left_semi")
    )
    both = phrase_counts_by_day(tracking).join(stored, ["year_month_date", "keyword"], "full").select(
        F.col("year_month_date").alias("year_month"),
        F.col("keyword").alias("phrase"),
        F.coalesce("searches", F.lit(0).cast("bigint")).alias("searches"),
        F.coalesce("stored_rows", F.lit(0).cast("bigint")).alias("stored_rows"),
        "stored_count",
    )
    agree = (F.col("stored_rows") == 1) & F.col("stored_count").eqNullSafe(F.col("searches"))
    return both.where(~agree)
