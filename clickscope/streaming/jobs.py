"""Structured Streaming jobs over the delivery feed.

Sinks are exactly-once across stops and restarts:

* Ingest and upsert write with the file sink, whose commit log
  (``_spark_metadata``) lists only the files of committed micro-batches, and
  whose checkpoint records the source offsets of each batch.
* Running counts keep their totals in Spark's state store and run in update
  mode; each micro-batch's changed totals are appended to a changelog tagged
  with the batch id. A batch replayed after a crash recomputes the same totals
  from the same state version, so a repeated batch only adds identical rows,
  and readers keep, per key, the row of the highest batch id.

No watermark is set: late events are counted under their own day or window
however late they arrive, so state holds one row per key ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscope.config import SITE_ORIGIN
from clickscope.functions import is_product_click, local_day_key, product_id, search_term
from clickscope.operators import latest_per_key
from clickscope.plans.store import keyed_feed, merge_into_store, quarantined_feed
from clickscope.schema import TRACKING, TRACKING_COLUMNS, TRACKING_FEED
from clickscope.sources import tables as T
from clickscope.sources.tables import read_with_schema
from clickscope.session import work_folder

BATCH_ID = "batch_id"

# Micro-batch interval of continuously running streams.
DEFAULT_INTERVAL = "1 minute"


def read_feed_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The delivery feed as a stream of files with the declared feed schema."""
    reader = spark.readStream.format(fmt).schema(TRACKING_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def table_glob(tables: str, name: str) -> str:
    """A glob matching table ``name`` under ``tables``, whether it is one file or a folder.

    The streaming file source needs a folder or a glob; this makes the last
    character of ``{name}.parquet`` a one-character class.
    """
    location = T.table_location(tables, name)
    return f"{location[:-1]}[{location[-1]}]"


def _start(writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    """Start with a checkpoint: drain what is there and stop, or run every ``interval``."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


# ---- ingest -----------------------------------------------------------------


def start_ingest_stream(
    feed: DataFrame,
    target: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
) -> list[StreamingQuery]:
    """Store arriving page views under their local day key; quarantine rows without an instant.

    Two queries over the same source, each with its own checkpoint: the store
    (partitioned by ``year_month``) and the quarantine. The target must not be
    shared with a batch writer, whose files the sink's commit log would hide.
    """
    stored = (
        keyed_feed(feed)
        .select(*TRACKING_COLUMNS)
        .writeStream.format("parquet")
        .option("path", target)
        .partitionBy("year_month")
        .outputMode("append")
    )
    held = quarantined_feed(feed).writeStream.format("parquet").option("path", quarantine).outputMode("append")
    return [
        _start(stored, f"{checkpoint}/stored", available_now, interval),
        _start(held, f"{checkpoint}/quarantine", available_now, interval),
    ]


def _drain(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def ingest_tracking_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the streaming ingest over the whole feed and return the stored rows."""
    root = work_folder(spark, "ingest_tracking_stream")
    feed = read_feed_stream(spark, table_glob(tables, "tracking_feed"))
    _drain(start_ingest_stream(feed, f"{root}/store", f"{root}/quarantine", f"{root}/checkpoint", True))
    return read_with_schema(spark, TRACKING, f"{root}/store")


# ---- keyed upsert -------------------------------------------------------------


def start_upsert_changes(
    feed: DataFrame, changes: str, checkpoint: str, available_now: bool = False, interval: str = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append arriving page views, keyed and with their ``seq``, to the change log."""
    writer = keyed_feed(feed).writeStream.format("parquet").option("path", changes).outputMode("append")
    return _start(writer, checkpoint, available_now, interval)


def current_store(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The keyed store: ``base`` with every logged change applied, highest ``seq`` winning.

    Applying is a merge on read; arrival order of micro-batches does not
    matter, and a lower ``seq`` never replaces a higher one.
    """
    return merge_into_store(base, changes)


def stream_upsert_tracking(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the whole feed as a stream to the keyed store and return the final table."""
    root = work_folder(spark, "stream_upsert_tracking")
    feed = read_feed_stream(spark, table_glob(tables, "tracking_feed"))
    _drain([start_upsert_changes(feed, f"{root}/changes", f"{root}/checkpoint", True)])
    changes = spark.read.parquet(f"{root}/changes")
    return current_store(T.tracking(spark, tables), changes)


# ---- running counts -----------------------------------------------------------


def start_running_counts(
    counts: DataFrame, changelog: str, checkpoint: str, available_now: bool = False, interval: str = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Publish a streaming aggregation's changed totals, batch by batch, to a changelog."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(changelog)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return _start(writer, checkpoint, available_now, interval)


def read_running_counts(spark: SparkSession, changelog: str, keys: list[str]) -> DataFrame:
    """Current totals from a changelog: per key, the row of the highest batch id."""
    return latest_per_key(spark.read.parquet(changelog), keys, BATCH_ID).drop(BATCH_ID)


def _stamped(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("at").isNotNull()).withColumn("event_day", local_day_key("at"))


def search_term_count_stream(feed: DataFrame, base_url: str = SITE_ORIGIN) -> DataFrame:
    return (
        _stamped(feed)
        .select("event_day", search_term("uri", base_url).alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("event_day", "term")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


def ip_hit_count_stream(feed: DataFrame) -> DataFrame:
    return _stamped(feed).groupBy("event_day", "website_id", "ip").agg(F.count(F.lit(1)).alias("hits"))


def website_minute_hit_stream(feed: DataFrame) -> DataFrame:
    return (
        feed.where(F.col("at").isNotNull())
        .groupBy(F.window("at", "1 minute").alias("w"), "website_id")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(F.col("w.start").alias("window_start"), "website_id", "hits")
    )


def merchant_click_stream(feed: DataFrame, merchant_products: DataFrame) -> DataFrame:
    """Clicks per event day and merchant; a click counts once per merchant listing its product."""
    listed = merchant_products.select("merchant_id", "product_id").distinct()
    clicks = _stamped(feed).where(is_product_click("uri")).select("event_day", product_id("uri").alias("product_id"))
    return (
        clicks.join(listed, on="product_id", how="inner")
        .groupBy("event_day", "merchant_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def _run_counts(spark: SparkSession, tables: str, job: str, build, keys: list[str]) -> DataFrame:
    root = work_folder(spark, job)
    feed = read_feed_stream(spark, table_glob(tables, "tracking_feed"))
    _drain([start_running_counts(build(feed), f"{root}/changelog", f"{root}/checkpoint", True)])
    return read_running_counts(spark, f"{root}/changelog", keys)


def stream_search_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running searches per event day and term over the feed, after the whole feed."""
    return _run_counts(spark, tables, "stream_search_term_counts", search_term_count_stream, ["event_day", "term"])


def stream_ip_hit_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running hits per event day, website and client address over the feed."""
    return _run_counts(spark, tables, "stream_ip_hit_counts", ip_hit_count_stream, ["event_day", "website_id", "ip"])


def stream_website_minute_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Hits per website and one-minute event-time window over the feed, late events included."""
    return _run_counts(spark, tables, "stream_website_minute_hits", website_minute_hit_stream, ["window_start", "website_id"])


def stream_merchant_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Running clicks on each merchant's listed products per event day over the feed."""
    lists = T.merchant_products(spark, tables)
    return _run_counts(
        spark,
        tables,
        "stream_merchant_clicks",
        lambda feed: merchant_click_stream(feed, lists),
        ["event_day", "merchant_id"],
    )
