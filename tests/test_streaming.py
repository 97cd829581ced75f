"""Streams equal their batch counterparts, also after a stop and a restart from the checkpoint.

The feed is split here into several files, so that a stream started with one
file per trigger can be stopped half-way and resumed.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickscope import streaming
from clickscope.plans import store
from clickscope.schema import TRACKING
from clickscope.sources.tables import read_table, read_with_schema
from tests.compare import normalized

PIECES = 4


@pytest.fixture(scope="module")
def feed_files(spark, sf001, tmp_path_factory):
    """The sf0.01 feed written as ``PIECES`` files in seq order."""
    folder = str(tmp_path_factory.mktemp("feed"))
    feed = read_table(spark, sf001, "tracking_feed")
    bounds = feed.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // PIECES + 1
    for i in range(PIECES):
        lo = bounds[0] + i * step
        piece = feed.where((F.col("seq") >= lo) & (F.col("seq") < lo + step))
        piece.coalesce(1).write.parquet(os.path.join(folder, f"piece={i}"))
    files = []
    for i in range(PIECES):
        sub = os.path.join(folder, f"piece={i}")
        files += [os.path.join(sub, f) for f in os.listdir(sub) if f.endswith(".parquet")]
    return sorted(files)


def deliver(files, folder, first, last):
    """Make feed files ``first`` to ``last - 1`` appear in the source folder, oldest first."""
    for i in range(first, last):
        target = os.path.join(folder, f"part-{i:03d}.parquet")
        os.link(files[i], target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def run_in_two_goes(spark, files, start, tmp):
    """Half the feed arrives and is processed; the stream stops; the rest arrives; it restarts."""
    feed_dir = os.path.join(tmp, "incoming")
    os.makedirs(feed_dir)
    deliver(files, feed_dir, 0, PIECES // 2)
    first = start(streaming.read_feed_stream(spark, feed_dir, max_files_per_trigger=1), tmp)
    for q in first:
        q.processAllAvailable()
        q.stop()
    deliver(files, feed_dir, PIECES // 2, PIECES)
    second = start(streaming.read_feed_stream(spark, feed_dir, max_files_per_trigger=1), tmp)
    for q in second:
        q.processAllAvailable()
        q.stop()


def test_ingest_stream_survives_restart(spark, sf001, feed_files, tmp_path):
    base = str(tmp_path)

    def start(feed, root):
        return streaming.start_ingest_stream(
            feed, f"{root}/store", f"{root}/quarantine", f"{root}/ck", interval="0 seconds"
        )

    run_in_two_goes(spark, feed_files, start, base)
    stored = read_with_schema(spark, TRACKING, f"{base}/store")
    expected = store.ingest_tracking_batch(spark, sf001)
    assert normalized(map(tuple, stored.collect())) == normalized(map(tuple, expected.collect()))
    held = spark.read.parquet(f"{base}/quarantine")
    assert held.count() == read_table(spark, sf001, "tracking_feed").where("at IS NULL").count()
    assert set(r[0] for r in held.select("reason").distinct().collect()) <= {"missing_at"}


def test_running_counts_survive_restart(spark, sf001, feed_files, tmp_path):
    base = str(tmp_path)

    def start(feed, root):
        counts = streaming.jobs.search_term_count_stream(feed)
        return [streaming.start_running_counts(counts, f"{root}/log", f"{root}/ck", interval="0 seconds")]

    run_in_two_goes(spark, feed_files, start, base)
    got = streaming.read_running_counts(spark, f"{base}/log", ["event_day", "term"])
    batch = streaming.jobs.search_term_count_stream(read_table(spark, sf001, "tracking_feed"))
    assert normalized(map(tuple, got.collect())) == normalized(map(tuple, batch.collect()))
    batches = spark.read.parquet(f"{base}/log").select("batch_id").distinct().count()
    assert batches >= 2


def test_stream_upsert_survives_restart_and_order(spark, sf001, feed_files, tmp_path):
    base = str(tmp_path)

    def start(feed, root):
        return [streaming.start_upsert_changes(feed, f"{root}/changes", f"{root}/ck", interval="0 seconds")]

    run_in_two_goes(spark, feed_files, start, base)
    changes = spark.read.parquet(f"{base}/changes")
    final = streaming.current_store(read_table(spark, sf001, "tracking"), changes)
    batch = store.upsert_tracking(spark, sf001)
    feed_keys = store.keyed_feed(read_table(spark, sf001, "tracking_feed")).select("year_month", "at").distinct()
    on_feed = lambda df: df.join(feed_keys, ["year_month", "at"], "left_semi")
    assert normalized(map(tuple, on_feed(final).collect())) == normalized(map(tuple, on_feed(batch).collect()))
    assert final.count() == batch.count()
    reversed_changes = changes.orderBy(F.col("seq").desc())
    again = streaming.current_store(read_table(spark, sf001, "tracking"), reversed_changes.unionByName(changes))
    assert normalized(map(tuple, on_feed(again).collect())) == normalized(map(tuple, on_feed(final).collect()))
