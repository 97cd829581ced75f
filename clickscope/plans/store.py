"""The page-view store itself: loading, ingest, keyed upsert, de-duplication and audits.

The store is partitioned by ``year_month`` (the local day key). Ingest appends
under each event's own day and never overwrites a day; the keyed upsert and
the de-duplication produce a new version of the table, written elsewhere than
the table they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickscope.functions import local_day_key
from clickscope.operators import upsert_by_key
from clickscope.schema import EVENT_COLUMNS, TRACKING_COLUMNS
from clickscope.sources import tables as T
from clickscope.sources.sinks import append_rows, write_new_version

STORE_KEY = ["year_month", "at"]
DEFAULT_ERASED = ("u42",)
_ID_SPACE = " \t\r\n"  # around visitor ids


def load_tracking(spark: SparkSession, tables: str) -> DataFrame:
    """The stored page views, typed and in declared column order, nothing filtered."""
    return T.tracking(spark, tables)


def assign_day_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivered page view with the local day key of its instant."""
    return T.tracking_feed(spark, tables).select("seq", "at", local_day_key("at").alias("year_month"))


def keyed_feed(feed: DataFrame) -> DataFrame:
    """Delivered rows with an instant, as store rows (day key first) plus ``seq``."""
    return feed.where(F.col("at").isNotNull()).select(
        local_day_key("at").alias("year_month"), *EVENT_COLUMNS, "seq"
    )


def quarantined_feed(feed: DataFrame) -> DataFrame:
    """Delivered rows that cannot be stored, with the reason."""
    return feed.where(F.col("at").isNull()).withColumn("reason", F.lit("missing_at"))


def ingest_tracking_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The store rows a batch of delivered page views becomes: nothing merged or dropped but null instants."""
    return keyed_feed(T.tracking_feed(spark, tables)).select(*TRACKING_COLUMNS)


def ingest_tracking(feed: DataFrame, target: str, quarantine: str) -> dict[str, int]:
    """Append delivered page views to the day-partitioned store at ``target``.

    Creates the store if it is missing; existing days are only appended to.
    Rows without an instant go to ``quarantine`` with their reason. Returns
    the number of rows stored and quarantined. The rows are range-partitioned
    on (day, instant) before writing, so each task writes into few day folders
    and each file covers a contiguous stretch of time.
    """
    rows = keyed_feed(feed).select(*TRACKING_COLUMNS).repartitionByRange(*STORE_KEY)
    stored = append_rows(rows, path=target, partition_by=["year_month"])
    held = append_rows(quarantined_feed(feed), path=quarantine)
    return {"stored": stored, "quarantined": held}


def merge_into_store(store: DataFrame, updates: DataFrame, store_is_keyed: bool = False) -> DataFrame:
    """The store after applying keyed ``updates`` (with ``seq``), the highest ``seq`` winning.

    A store that may hold several rows per key (as loaded rows do) is reduced
    to one row per key everywhere, in one aggregation combined map-side.

    A store already keyed (``store_is_keyed``, e.g. the result of an earlier
    merge) is merged day by day: the key starts with the day, so updates can
    only change the days they carry. Rows of other days pass through
    untouched, with no shuffle: they are kept by an anti-join against the
    updated days, a table of one row per calendar day that is broadcast. Only
    the updated days go through the aggregation; when the store is
    partitioned by day, dynamic partition pruning limits that read to those
    days.
    """
    if not store_is_keyed:
        return upsert_by_key(store, updates, STORE_KEY, "seq", TRACKING_COLUMNS)
    days = F.broadcast(updates.select("year_month").distinct())
    untouched = store.join(days, on="year_month", how="left_anti").select(*TRACKING_COLUMNS)
    affected = store.join(days, on="year_month", how="left_semi")
    merged = upsert_by_key(affected, updates, STORE_KEY, "seq", TRACKING_COLUMNS)
    return untouched.unionByName(merged)


def upsert_tracking(spark: SparkSession, tables: str) -> DataFrame:
    """The store after merging the feed under the key (day, instant), last delivery winning."""
    return merge_into_store(T.tracking(spark, tables), keyed_feed(T.tracking_feed(spark, tables)))


def dedupe_tracking(spark: SparkSession, tables: str) -> DataFrame:
    """The store with rows stored twice removed (all eight columns compared, nulls equal)."""
    return T.tracking(spark, tables).dropDuplicates()


def write_tracking_version(table: DataFrame, path: str) -> str:
    """Write a derived store (de-duplicated, upserted) as a new day-partitioned version.

    Rows are range-partitioned on (day, instant) first: each file then holds
    a contiguous stretch of time, so Parquet statistics on ``at`` let
    time-range reads skip row groups, and a busy day is split over several
    tasks and files instead of one.
    """
    clustered = table.repartitionByRange(*STORE_KEY).sortWithinPartitions(*STORE_KEY)
    return write_new_version(clustered, path, partition_by=["year_month"])


def tracking_key_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Store keys held by more than one row, with how many distinct rows share them.

    Two grouped passes, each combined map-side: copies per distinct row, then
    rows and distinct rows per key. A key shared by a huge number of rows is
    reduced before each shuffle instead of landing whole in one task.
    """
    copies = T.tracking(spark, tables).groupBy(*TRACKING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy(*STORE_KEY)
        .agg(F.sum("copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def day_partition_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per stored day key: rows, earliest and latest instant, rows filed under another day."""
    return (
        T.tracking(spark, tables)
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("at").alias("min_at"),
            F.max("at").alias("max_at"),
            F.count_if(~local_day_key("at").eqNullSafe(F.col("year_month"))).alias("misplaced"),
        )
    )


def tracking_problems(tracking: DataFrame) -> F.Column:
    """The failed checks of a page view, in a fixed order; empty when it is valid."""
    ip = F.trim(F.col("ip"), F.lit(" \t\r\n"))
    return F.array_compact(
        F.array(
            F.when(~local_day_key("at").eqNullSafe(F.col("year_month")), F.lit("day_mismatch")),
            F.when(F.col("website_id").isNull() | (F.col("website_id") <= 0), F.lit("no_website")),
            F.when(F.col("ip").isNull() | (ip == "") | (ip == "unknown"), F.lit("no_ip")),
            F.when(F.col("uri").isNull() | (F.col("uri") == ""), F.lit("no_uri")),
        )
    )


def validate_tracking_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Every page view with the list of checks it fails."""
    tracking = T.tracking(spark, tables)
    return tracking.withColumn("problems", tracking_problems(tracking))


def split_validated(validated: DataFrame, clean: str, quarantine: str) -> dict[str, int]:
    """Write valid rows to a clean table and the others, with reasons, to a quarantine table."""
    ok = F.size("problems") == 0
    stored = append_rows(validated.where(ok).drop("problems"), path=clean, partition_by=["year_month"])
    held = append_rows(validated.where(~ok), path=quarantine)
    return {"clean": stored, "quarantined": held}


def feed_redeliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Events delivered more than once (same seven event columns, different seq)."""
    return (
        T.tracking_feed(spark, tables)
        .groupBy(*EVENT_COLUMNS)
        .agg(
            F.min("seq").alias("first_seq"),
            F.count(F.lit(1)).alias("deliveries"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("deliveries") > 1)
        .select("first_seq", *EVENT_COLUMNS, "deliveries", "last_seq")
    )


def late_feed_events(spark: SparkSession, tables: str) -> DataFrame:
    """Delivered rows that arrived on a later local day than they happened."""
    lag_ms = F.unix_millis("received_at") - F.unix_millis("at")
    return (
        T.tracking_feed(spark, tables)
        .where(F.col("at").isNotNull())
        .select(
            local_day_key("received_at").alias("arrival_day"),
            local_day_key("at").alias("event_day"),
            lag_ms.alias("lag_ms"),
        )
        .where(F.col("event_day") < F.col("arrival_day"))
        .groupBy("arrival_day", "event_day")
        .agg(F.count(F.lit(1)).alias("row_count"), F.max("lag_ms").alias("max_lag_ms"))
    )


def rows_of_visitors(visitors: list[str] | tuple[str, ...]) -> F.Column:
    """Whether a row's visitor is one of ``visitors``, whatever the case of the id and the white space around it.

    Never null: a row without a visitor id is nobody's.
    """
    listed = [v.strip(_ID_SPACE).lower() for v in visitors]
    own = F.lower(F.trim(F.col("user_id"), F.lit(_ID_SPACE)))
    return F.coalesce(own.isin([v for v in listed if v]), F.lit(False))


def erase_visitors(spark: SparkSession, tables: str, visitors: list[str] | tuple[str, ...] = DEFAULT_ERASED) -> DataFrame:
    """All page views but those of ``visitors``."""
    return T.tracking(spark, tables).where(~rows_of_visitors(visitors))


def write_without_visitors(
    spark: SparkSession, tables: str, visitors: list[str] | tuple[str, ...], store: str, feed: str
) -> dict[str, int]:
    """Write new versions of the store and the feed without the rows of ``visitors``; returns the rows removed from each.

    Both are cleaned, so that a later load of the feed does not bring the page views back. The
    old versions are left for the caller to delete.
    """
    removed = {}
    for name, path in (("tracking", store), ("tracking_feed", feed)):
        seen = Observation(f"erased from {name}")
        rows = T.read_table(spark, tables, name).observe(seen, F.count_if(rows_of_visitors(visitors)).alias("removed"))
        kept = rows.where(~rows_of_visitors(visitors))
        write_new_version(kept, path, partition_by=["year_month"] if name == "tracking" else None)
        removed[name] = int(seen.get["removed"])
    return removed


def merge_events(tracking: DataFrame, feed: DataFrame) -> DataFrame:
    """Every event of the store and the feed once, under its own local day.

    Events are equal when all seven event columns are, nulls included. Deliveries without an
    instant have no day and are left out.
    """
    delivered = feed.where("at is not null").select(*EVENT_COLUMNS)
    events = tracking.select(*EVENT_COLUMNS).unionByName(delivered).dropDuplicates()
    return events.select(local_day_key("at").alias("year_month"), *EVENT_COLUMNS)


def rebuild_event_store(spark: SparkSession, tables: str) -> DataFrame:
    """The event store made anew from stored and delivered page views, late deliveries included."""
    return merge_events(T.tracking(spark, tables), T.tracking_feed(spark, tables))


def write_rebuilt_store(spark: SparkSession, tables: str, path: str, quarantine: str) -> int:
    """Write the rebuilt store as a new version by day; returns the deliveries put into ``quarantine`` with a reason."""
    write_tracking_version(rebuild_event_store(spark, tables), path)
    return append_rows(quarantined_feed(T.tracking_feed(spark, tables)), path=quarantine)
