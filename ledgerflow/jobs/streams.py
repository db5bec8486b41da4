"""Streaming jobs run as replays of the archived feeds.

Each job starts Structured Streaming queries over the archived Parquet
feeds (the file source stands in for the broker), runs them to the end of
the available data with a checkpoint, and returns the sink's table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.jobs.common import resolve_now
from ledgerflow.jobs.feeds_io import run_folder
from ledgerflow.schemas import COLLECTIONS, TRADES
from ledgerflow.plans.quality import union_all
from ledgerflow.sources import files, kafka
from ledgerflow.session import use_utc
from ledgerflow.streaming import alerts as stream_alerts
from ledgerflow.streaming import operations, refreshing, sinks
from ledgerflow.sources.tables import read_feed
from ledgerflow.streaming.sources import (
    archived_feed_stream,
    sliced_feed_stream,
    stage_time_slices,
)


def published_baselines(spark: SparkSession, trades_raw: DataFrame, folder: str, upto: dt.datetime | None = None) -> DataFrame:
    """Run the statistics operation over a trade stream to its end; returns
    the baselines it published, as a stream.  With ``upto``, they are those
    of that time."""
    feed = os.path.join(folder, "stats-feed")
    operations.start(
        "transaction_stats",
        trades_raw,
        os.path.join(folder, "stats"),
        os.path.join(folder, "stats-checkpoint"),
        available_now=True,
        feed_path=feed,
        upto=upto,
    ).awaitTermination()
    return files.stream_stats_feed(spark, stream_alerts.feed_files(feed))


def start_archived(spark: SparkSession, tables_dir: str, name: str, folder: str, now: dt.datetime | None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a named operation over its archived feed, with sink and checkpoint inside ``folder``.

    An archive is read from its first record and to its end; start offsets
    and triggers apply to live topics.  ``now`` stands for the clock.  An
    operation that needs baselines gets those published from the same
    archive as of that time.
    """
    op = operations.OPERATIONS[name]
    now = now or operations.wall_clock()
    raw = archived_feed_stream(spark, tables_dir, op.collection, max_files_per_trigger)
    baselines = published_baselines(spark, raw, folder, now) if op.reads_baselines else None
    return operations.start(op, raw, os.path.join(folder, "sink"), os.path.join(folder, "checkpoint"), clock=lambda: now,
                            available_now=True, baselines=baselines)


def run_operation_by_name(spark: SparkSession, tables_dir: str, name: str = "net_wealth",
                          max_files_per_trigger: int | None = None, now=None) -> DataFrame:
    """Run a named operation from its archived feed to its sink with its
    output mode, then return the sink's current table.

    Without ``now`` the clock counts, except for alerts, which are judged at
    the replay clock.
    """
    use_utc(spark)
    op = operations.OPERATIONS[name]
    if now is not None or op.reads_baselines:
        now = resolve_now(spark, tables_dir, op.collection, now)
    folder = run_folder(spark, f"op-{name}")
    start_archived(spark, tables_dir, name, folder, now, max_files_per_trigger).awaitTermination()
    return operations.read_result(spark, op, os.path.join(folder, "sink"))


def run_all_operations(spark: SparkSession, tables_dir: str, now=None, folder: str | None = None) -> DataFrame:
    """Run every named operation over its archived feed, each into its own
    table, and report what it produced.

    All run in one session at the same time, each with its own checkpoint.
    The first failure stops the others and is raised.  ``now`` (default: the
    clock) is the same for all.  With a ``folder`` from an earlier run, each
    operation goes on from its checkpoint.  Its table lies in
    ``<folder>/<operation>/sink``.  Columns: operation, input_topic,
    output_topic, output_mode, result_rows.
    """
    use_utc(spark)
    now = operations.wall_clock() if now is None else resolve_now(spark, tables_dir, TRADES, now)
    folder = folder or run_folder(spark, "all-operations")
    queries: dict[str, StreamingQuery] = {}
    try:
        # Alerts wait for the published statistics, so the others are started first.
        for name in sorted(operations.OPERATIONS, key=lambda n: operations.OPERATIONS[n].reads_baselines):
            queries[name] = start_archived(spark, tables_dir, name, os.path.join(folder, name), now)
        for query in queries.values():
            query.awaitTermination()
    finally:
        for query in queries.values():
            query.stop()
    rows = []
    for name, op in operations.OPERATIONS.items():
        result = operations.read_result(spark, op, os.path.join(folder, name, "sink"))
        rows.append(result.agg(F.count("*").alias("result_rows")).select(
            F.lit(name).alias("operation"), F.lit(op.collection.topic).alias("input_topic"),
            F.lit(kafka.result_topic(name)).alias("output_topic"), F.lit(op.mode).alias("output_mode"), "result_rows"))
    return union_all(rows)


def refreshing_baseline_alerts(spark: SparkSession, tables_dir: str, slice_seconds: int = 21600) -> DataFrame:
    """Replay the trade feed in arrival order through the detector that
    renews baselines every minute; returns the appended alerts.  They don't
    depend on how the replay is cut, as long as no minute is."""
    use_utc(spark)
    folder = run_folder(spark, "refreshing-baselines")
    slices = stage_time_slices(read_feed(spark, tables_dir, TRADES), os.path.join(folder, "replay"), slice_seconds)
    sink = os.path.join(folder, "alerts")
    refreshing.start_refreshing_alerts(
        sliced_feed_stream(spark, slices), sink, os.path.join(folder, "checkpoint"), available_now=True
    ).awaitTermination()
    return sinks.read_appended(spark, sink)


def stream_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An append-mode operation (price ticks) replayed from the archive."""
    return run_operation_by_name(spark, tables_dir, "price_at_an_instant")


def stream_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An update-mode operation (net cash flow, upserted by account)."""
    return run_operation_by_name(spark, tables_dir, "net_wealth")


def stream_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A complete-mode operation (product occurrences, whole table each trigger)."""
    return run_operation_by_name(spark, tables_dir, "product_relative_reach")


def stream_dedup_first(spark: SparkSession, tables_dir: str, now=None, slice_seconds: int = 21600) -> DataFrame:
    """Per account, the first fresh baseline that the statistics operation
    publishes while the trade feed is replayed in arrival order."""
    use_utc(spark)
    now = resolve_now(spark, tables_dir, TRADES, now)
    folder = run_folder(spark, "dedup-first")
    slices = stage_time_slices(read_feed(spark, tables_dir, TRADES), os.path.join(folder, "replay"), slice_seconds)
    replay = sliced_feed_stream(spark, slices)
    kept = os.path.join(folder, "baselines")
    stream_alerts.start_first_baselines(
        published_baselines(spark, replay, folder), kept, os.path.join(folder, "checkpoint"), lambda: now, available_now=True
    ).awaitTermination()
    return sinks.read_changelog(spark, kept, ["account_id"])


def subscribe_feed_topic(spark: SparkSession, tables_dir: str, collection: str = "transactions") -> DataFrame:
    """Read one collection's archived topic as a stream of raw messages from
    its earliest record; returns the delivered records."""
    use_utc(spark)
    folder = run_folder(spark, f"subscribe-{collection}")
    raw = archived_feed_stream(spark, tables_dir, COLLECTIONS[collection])
    sink, ckpt = os.path.join(folder, "sink"), os.path.join(folder, "checkpoint")
    query = (
        raw.select("topic", "kafka_partition", "kafka_offset", "value", "broker_ts")
        .writeStream.format("parquet")
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return spark.read.parquet(sink)


def high_risk_accounts_streaming(spark: SparkSession, tables_dir: str, now=None,
                                 slice_seconds: int = 7200) -> DataFrame:
    """Replay the trade feed in arrival order through the statistics
    operation, publishing its feed, then run the alert stream over that feed
    and the same replay; returns the appended alerts.

    The replay advances one arrival-time slice per micro-batch, so baselines
    are published as they evolve.  Freshness is judged against ``now``
    (default: the replay clock).
    """
    use_utc(spark)
    now = resolve_now(spark, tables_dir, TRADES, now)
    folder = run_folder(spark, "high-risk")
    slices = stage_time_slices(read_feed(spark, tables_dir, TRADES), os.path.join(folder, "replay"), slice_seconds)
    baselines = published_baselines(spark, sliced_feed_stream(spark, slices), folder)
    sink = os.path.join(folder, "alerts")
    stream_alerts.start_alerts(
        sliced_feed_stream(spark, slices),
        baselines,
        sink,
        os.path.join(folder, "alerts-checkpoint"),
        clock=lambda: now,
        available_now=True,
    ).awaitTermination()
    return sinks.read_appended(spark, sink)


def trending_symbols_streaming_watermarked(spark: SparkSession, tables_dir: str,
                                           slice_seconds: int = 7200) -> DataFrame:
    """Top 3 symbols per 5-minute window, kept by a watermarked stream.

    The trade feed is replayed in arrival order, one arrival-time slice per
    micro-batch, so the 5-minute watermark advances as it would live and
    trades arriving behind it are dropped.
    """
    use_utc(spark)
    folder = run_folder(spark, "trending-watermarked")
    slices = stage_time_slices(read_feed(spark, tables_dir, TRADES), os.path.join(folder, "replay"), slice_seconds)
    sink = os.path.join(folder, "counts")
    query = stream_alerts.start_watermarked_trending(
        sliced_feed_stream(spark, slices),
        sink,
        os.path.join(folder, "checkpoint"),
        available_now=True,
    )
    query.awaitTermination()
    return stream_alerts.read_watermarked_trending(spark, sink)


def symbol_vwap_streaming(spark: SparkSession, tables_dir: str, slice_seconds: int = 7200) -> DataFrame:
    """Volume-weighted average price per symbol and 5-minute window, kept by
    a watermarked stream over the trade feed replayed in arrival order;
    trades arriving more than 5 minutes behind the watermark are dropped."""
    use_utc(spark)
    folder = run_folder(spark, "vwap-watermarked")
    slices = stage_time_slices(read_feed(spark, tables_dir, TRADES), os.path.join(folder, "replay"), slice_seconds)
    sink = os.path.join(folder, "sums")
    stream_alerts.start_watermarked_vwap(
        sliced_feed_stream(spark, slices),
        sink,
        os.path.join(folder, "checkpoint"),
        available_now=True,
    ).awaitTermination()
    return stream_alerts.read_watermarked_vwap(spark, sink)
