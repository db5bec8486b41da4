"""The streaming large-purchase detector and watermarked trending.

Baselines arrive on the statistics feed that the ``transaction_stats``
operation publishes.  Each account's first qualifying baseline (more than
three transactions, updated within 20 minutes of the clock) is kept and
never replaced; buys are scored against it as they arrive.  Buys that come
before their account's baseline wait for it until they are 5 minutes behind
the newest trade; buys that arrive later than that are dropped.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.columns import is_valid_key
from ledgerflow.operators.ranking import top_k_per_group
from ledgerflow.plans.alerts import BUY_LATENESS, Z_THRESHOLD, alerts_from_scores, qualifying, score_buys
from ledgerflow.schemas import TRADES
from ledgerflow.sources.decode import decode_feed
from ledgerflow.streaming import sinks
from ledgerflow.streaming.sources import state_in_one_wave

# Kept baselines are folded into one table after so many micro-batches.
COMPACT_EVERY = 100


def _interval(delta: dt.timedelta) -> str:
    return f"{int(delta.total_seconds())} seconds"


def feed_files(feed_path: str) -> str:
    """Glob of the message files of a batch-folder feed."""
    return os.path.join(feed_path, "*", "part-*")


def keep_first_baselines(stats: DataFrame, path: str, batch_id: int, now: dt.datetime) -> DataFrame:
    """Add the baselines of one micro-batch to the kept ones under ``path``
    and return all kept baselines.

    Of several qualifying baselines of an account in one micro-batch the
    earliest is kept; an account that has one already keeps it.
    """
    spark = stats.sparkSession
    values = F.struct("last_updated", "transactions_count", "mean_total", "stddev_total")
    first = (
        qualifying(stats.where(F.col("account_id").isNotNull()), now)
        .groupBy("account_id").agg(F.min(values).alias("first")).select("account_id", "first.*")
    )
    if sinks.committed_ids(spark, path):
        first = first.join(sinks.read_changelog(spark, path, ["account_id"]), "account_id", "left_anti")
    sinks.write_batch(first, path, batch_id)
    if batch_id and batch_id % COMPACT_EVERY == 0:
        sinks.compact_changelog(spark, path, ["account_id"], upto=batch_id)
    return sinks.read_changelog(spark, path, ["account_id"])


def start_first_baselines(stats: DataFrame, path: str, checkpoint: str, clock: Callable[[], dt.datetime],
                          available_now: bool = False) -> StreamingQuery:
    """Keep each account's first qualifying baseline of a statistics stream under ``path``."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        keep_first_baselines(batch, path, batch_id, clock())

    writer = stats.writeStream.queryName("first_baselines").option("checkpointLocation", checkpoint).foreachBatch(keep)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _newest_micros(trades: DataFrame) -> int | None:
    return trades.agg(F.max(F.unix_micros("event_time"))).first()[0]


def start_alerts(trades_raw: DataFrame, stats: DataFrame, sink_path: str, checkpoint: str,
                 clock: Callable[[], dt.datetime], available_now: bool = False, threshold: float = Z_THRESHOLD,
                 lateness: dt.timedelta = BUY_LATENESS) -> StreamingQuery:
    """Start the detector on a raw trade stream and a stream of typed
    baselines, from files or a topic; alerts go to ``sink_path``, once each.

    Each micro-batch joins its buys to the kept baselines as a batch join,
    so adaptive execution can split a very active account.  Kept baselines
    and waiting buys lie beside the checkpoint.
    """
    trades = decode_feed(trades_raw, TRADES, ["account_id", "transaction_code", "total"]).where("event_time IS NOT NULL")
    both = trades.select(F.struct("account_id", "transaction_code", "total", "event_time").alias("trade")).unionByName(
        stats.select(F.struct(*stats.columns).alias("baseline")), allowMissingColumns=True
    )
    kept, waiting = (os.path.join(checkpoint, "detector", name) for name in ("baselines", "waiting"))
    behind = int(lateness.total_seconds() * 1_000_000)

    def detect(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        new = batch.where("trade IS NOT NULL").select("trade.*")
        baselines = keep_first_baselines(batch.where("baseline IS NOT NULL").select("baseline.*"), kept, batch_id, clock())
        buys = new.where((F.col("transaction_code") == "buy") & F.col("account_id").isNotNull())
        earlier = sinks.read_one(spark, waiting, batch_id - 1)
        mark = _newest_micros(earlier) if earlier is not None else None
        if mark is not None:
            buys = buys.where(F.unix_micros("event_time") >= mark - behind)
        if earlier is not None:
            buys = buys.unionByName(earlier)
        sinks.write_batch(alerts_from_scores(score_buys(buys, baselines), threshold), sink_path, batch_id)

        newest = max((m for m in (mark, _newest_micros(new)) if m is not None), default=None)
        open_buys = buys.join(baselines.select("account_id"), "account_id", "left_anti").where(F.col("account_id").isNotNull())
        if newest is not None:
            # A row without an account carries the newest event time on.
            newest_row = spark.range(1).select(F.timestamp_micros(F.lit(newest)).alias("event_time"))
            open_buys = open_buys.where(F.unix_micros("event_time") >= newest - behind).unionByName(
                newest_row, allowMissingColumns=True)
        sinks.write_batch(open_buys, waiting, batch_id)
        batch.unpersist()

    writer = both.writeStream.queryName("high_risk_accounts").option("checkpointLocation", checkpoint).foreachBatch(detect)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def watermarked_symbol_counts(trades_raw: DataFrame, window_seconds: int = 300,
                              lateness: dt.timedelta = BUY_LATENESS) -> DataFrame:
    """Trades per (5-minute window, symbol) on a stream whose watermark drops
    trades arriving more than ``lateness`` behind; old windows are evicted."""
    trades = decode_feed(trades_raw, TRADES, ["account_id", "symbol"])
    named = trades.where(is_valid_key("account_id") & F.col("event_time").isNotNull())
    w = F.window("event_time", f"{window_seconds} seconds")
    counts = named.withWatermark("event_time", _interval(lateness)).groupBy(w.alias("w"), "symbol").count()
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "symbol", "count"
    )


def start_watermarked_trending(trades_raw: DataFrame, sink_path: str, checkpoint: str,
                               available_now: bool = False) -> StreamingQuery:
    """Keep per-window symbol counts in update mode as a changelog keyed by
    (window_start, symbol); :func:`read_watermarked_trending` ranks them."""
    counts = watermarked_symbol_counts(trades_raw)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, sink_path, batch_id)

    writer = (
        counts.writeStream.queryName("trending_symbols_watermarked")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="2 seconds")
    with state_in_one_wave(trades_raw.sparkSession):
        return writer.start()


def read_watermarked_trending(spark: SparkSession, sink_path: str, k: int = 3) -> DataFrame:
    """Top k symbols of every window from the watermarked count changelog."""
    counts = sinks.read_changelog(spark, sink_path, ["window_start", "symbol"])
    ranked = top_k_per_group(counts, ["window_start"], "count", "symbol", k)
    return ranked.select("window_start", "window_end", "symbol", "count", "index")


def watermarked_vwap(trades_raw: DataFrame, window_seconds: int = 300,
                     lateness: dt.timedelta = BUY_LATENESS) -> DataFrame:
    """Traded quantity, price-times-quantity and ticks per (5-minute window,
    symbol) on a stream.  One event-time watermark drives both stateful
    steps: exact repeat records are dropped within it, trades more than
    ``lateness`` behind it are dropped, and finished windows are evicted."""
    trades = decode_feed(trades_raw, TRADES, ["account_id", "symbol", "price", "amount"])
    ticks = (
        trades.where(
            is_valid_key("account_id")
            & F.col("event_time").isNotNull()
            & F.col("symbol").isNotNull()
            & F.col("price").isNotNull()
            & (F.col("amount") > 0)
        )
        .withWatermark("event_time", _interval(lateness))
        .dropDuplicatesWithinWatermark(["topic", "kafka_partition", "kafka_offset"])
    )
    w = F.window("event_time", f"{window_seconds} seconds")
    sums = ticks.groupBy("symbol", w.alias("w")).agg(
        F.sum(F.col("amount").cast("bigint")).alias("volume"),
        F.sum(F.col("price") * F.col("amount")).alias("value"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return sums.select("symbol", F.col("w.start").alias("window_start"), "volume", "value", "ticks")


def start_watermarked_vwap(trades_raw: DataFrame, sink_path: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Keep per-window VWAP sums in update mode as a changelog keyed by
    (symbol, window_start); :func:`read_watermarked_vwap` divides them."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, sink_path, batch_id)

    writer = (
        watermarked_vwap(trades_raw).writeStream.queryName("symbol_vwap_watermarked")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    with state_in_one_wave(trades_raw.sparkSession):
        return writer.start()


def read_watermarked_vwap(spark: SparkSession, sink_path: str) -> DataFrame:
    """Volume-weighted average price per (symbol, window) from the changelog.
    Columns: symbol, window_start, volume, vwap, ticks."""
    sums = sinks.read_changelog(spark, sink_path, ["symbol", "window_start"])
    return sums.select("symbol", "window_start", "volume", (F.col("value") / F.col("volume")).alias("vwap"), "ticks")
