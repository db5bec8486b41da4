"""Named streaming operations: a transform bound to its feed, start offset,
output mode, trigger and sink.

An :class:`Operation` holds a streaming-safe ``transform`` (decode, filter,
aggregate) and an optional ``finish`` step that runs on each micro-batch
result inside ``foreachBatch``, for work Structured Streaming does not
allow on a stream, such as ranking with ``row_number``.  ``start`` runs an
operation from any raw source (Kafka or replayed files) into idempotent
batch-folder sinks, with a checkpoint so that a restart resumes where it
stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.ranking import top_k
from ledgerflow.plans import alerts, cash_flow, demographics, event_counts, products, publish, symbols
from ledgerflow.schemas import ACCOUNTS, CUSTOMERS, TRADES, Collection
from ledgerflow.sources import kafka
from ledgerflow.sources.decode import decode_feed, decode_stats_feed
from ledgerflow.streaming import alerts as stream_alerts
from ledgerflow.streaming import sinks

Clock = Callable[[], dt.datetime]


def wall_clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


@dataclass(frozen=True)
class Operation:
    """A named analytic bound to its feed and streaming settings."""

    name: str
    collection: Collection
    fields: tuple[str, ...] | None
    starting: str
    mode: str
    transform: Callable[[DataFrame, dt.datetime | Column], DataFrame] | None
    trigger_seconds: float = 0.0
    finish: Callable[[DataFrame, dt.datetime], DataFrame] | None = None
    key: tuple[str, ...] = ()
    publishes: str | None = None
    reads_baselines: bool = False
    description: str = field(default="", compare=False)


def _current_window_top(key: str) -> Callable[[DataFrame, dt.datetime], DataFrame]:
    def finish(window_counts: DataFrame, now: dt.datetime) -> DataFrame:
        ts = F.lit(now).cast("timestamp")
        current = window_counts.where((F.col("window_start") <= ts) & (ts < F.col("window_end")))
        return top_k(current.select(key, "count"), "count", key, 3)

    return finish


def _trending_products_counts(accounts: DataFrame, now) -> DataFrame:
    return products.product_window_counts(accounts)


def _trending_symbols_counts(trades: DataFrame, now) -> DataFrame:
    return symbols.symbol_window_counts(trades)


OPERATIONS: dict[str, Operation] = {
    op.name: op
    for op in [
        Operation("customers_count", CUSTOMERS, ("_id",), "earliest", "complete",
                  lambda df, now: event_counts.customers_count(df)),
        Operation("transactions_count", TRADES, ("account_id",), "earliest", "complete",
                  lambda df, now: event_counts.transactions_count(df)),
        Operation("accounts_count", ACCOUNTS, ("_id",), "earliest", "complete",
                  lambda df, now: event_counts.accounts_count(df)),
        Operation("price_at_an_instant", TRADES, ("account_id", "symbol", "price"), "latest", "append",
                  lambda df, now: symbols.price_at_an_instant(df)),
        Operation("product_relative_reach", ACCOUNTS, ("products",), "earliest", "complete",
                  lambda df, now: products.product_relative_reach(df)),
        Operation("net_wealth", TRADES, ("account_id", "transaction_code", "total"), "latest", "update",
                  lambda df, now: cash_flow.net_wealth(df), key=("account_id",)),
        Operation("trending_list_of_products", ACCOUNTS, ("_id", "products"), "latest", "complete",
                  _trending_products_counts, trigger_seconds=2.0, finish=_current_window_top("product")),
        Operation("trending_list_of_symbols", TRADES, ("account_id", "symbol"), "latest", "complete",
                  _trending_symbols_counts, trigger_seconds=2.0, finish=_current_window_top("symbol")),
        Operation("age_demographic", CUSTOMERS, ("birthdate",), "earliest", "update",
                  demographics.age_demographic, key=("age_range",)),
        Operation("transaction_stats", TRADES, ("account_id", "total"), "earliest", "update",
                  lambda df, now: alerts.transaction_stats(df), trigger_seconds=60.0,
                  key=("account_id",), publishes="account_id"),
        Operation("high_risk_accounts", TRADES, ("account_id", "transaction_code", "total"), "latest", "append",
                  None, reads_baselines=True),
    ]
}


def kafka_feed(spark: SparkSession, op: Operation | str, bootstrap_servers: str,
               extra: dict[str, str] | None = None) -> DataFrame:
    """An operation's feed topic as a raw stream, from the operation's start offset."""
    op = OPERATIONS[op] if isinstance(op, str) else op
    topic = kafka.feed_topic(op.collection.name)
    return kafka.subscribe_feed_topic(spark, kafka.source_options(bootstrap_servers, topic, op.starting, extra))


def kafka_baselines(spark: SparkSession, bootstrap_servers: str, extra: dict[str, str] | None = None) -> DataFrame:
    """Typed baselines from the topic that the statistics operation publishes."""
    options = kafka.source_options(bootstrap_servers, kafka.result_topic("transaction_stats"), "earliest", extra)
    return decode_stats_feed(kafka.subscribe_feed_topic(spark, options))


def _result(op: Operation, raw: DataFrame, clock: Clock, upto: dt.datetime | None = None) -> DataFrame:
    """The operation's result as a stream, over events up to a time if one is given.  With the wall clock, its date is that of each micro-batch."""
    if op.transform is None:
        raise ValueError(f"{op.name} reads baselines too; run it with start()")
    now = F.current_timestamp() if clock is wall_clock else clock()
    events = decode_feed(raw, op.collection, list(op.fields) if op.fields is not None else None)
    return op.transform(events if upto is None else events.where(F.col("event_time") <= F.lit(upto)), now)


def _trigger(writer, trigger_seconds: float, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger_seconds:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer


def start(
    op: Operation | str,
    raw: DataFrame,
    sink_path: str,
    checkpoint: str,
    clock: Clock = wall_clock,
    available_now: bool = False,
    feed_path: str | None = None,
    baselines: DataFrame | None = None,
    upto: dt.datetime | None = None,
) -> StreamingQuery:
    """Start one operation on a raw streaming source.

    Complete mode writes a snapshot per micro-batch, update mode a
    changelog keyed by ``op.key``, append mode the new rows; each
    micro-batch goes to its own folder, written once per batch id.  An
    operation that ``publishes`` also writes its changed rows as keyed flat
    JSON messages under ``feed_path``.  One that ``reads_baselines`` needs
    their stream as ``baselines``.  With ``upto``, later events don't count.
    """
    if isinstance(op, str):
        op = OPERATIONS[op]
    if op.reads_baselines:
        if baselines is None:
            raise ValueError(f"{op.name} needs a stream of baselines")
        return stream_alerts.start_alerts(raw, baselines, sink_path, checkpoint, clock, available_now)
    result = _result(op, raw, clock, upto)

    def write(batch: DataFrame, batch_id: int) -> None:
        out = op.finish(batch, clock()) if op.finish else batch
        if not (op.publishes and feed_path):
            sinks.write_batch(out, sink_path, batch_id)
            return
        batch.persist()
        sinks.write_batch(out, sink_path, batch_id)
        sinks.write_value_batch(publish.encode_messages(batch, op.publishes), feed_path, batch_id)
        batch.unpersist()

    writer = (
        result.writeStream.queryName(op.name if upto is None else f"{op.name}_as_of")
        .outputMode(op.mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return _trigger(writer, op.trigger_seconds, available_now).start()


def read_result(spark, op: Operation | str, sink_path: str) -> DataFrame:
    """The current result table of an operation's sink."""
    if isinstance(op, str):
        op = OPERATIONS[op]
    if op.mode == "complete":
        return sinks.read_snapshot(spark, sink_path)
    if op.mode == "update":
        return sinks.read_changelog(spark, sink_path, list(op.key))
    return sinks.read_appended(spark, sink_path)


def start_console(op: Operation | str, raw: DataFrame, checkpoint: str, clock: Clock = wall_clock,
                  rows: int = 20, available_now: bool = False) -> StreamingQuery:
    """Print an operation's result each trigger (its finish step applied),
    for watching a feed by hand."""
    if isinstance(op, str):
        op = OPERATIONS[op]
    result = _result(op, raw, clock)

    def show(batch: DataFrame, batch_id: int) -> None:
        out = op.finish(batch, clock()) if op.finish else batch
        out.show(rows, truncate=False)

    writer = result.writeStream.queryName(f"{op.name}_console").outputMode(op.mode).option(
        "checkpointLocation", checkpoint
    ).foreachBatch(show)
    return _trigger(writer, op.trigger_seconds, available_now).start()


def start_kafka_publish(op: Operation | str, raw: DataFrame, key: str, kafka_options: dict[str, str],
                        checkpoint: str, clock: Clock = wall_clock) -> StreamingQuery:
    """Publish an operation's result rows as keyed flat-JSON messages to a
    Kafka topic (``kafka_options`` from :func:`ledgerflow.sources.kafka.sink_options`).

    Each micro-batch is written with the batch Kafka writer inside
    ``foreachBatch``, which works for every output mode.
    """
    if isinstance(op, str):
        op = OPERATIONS[op]
    result = _result(op, raw, clock)

    def send(batch: DataFrame, batch_id: int) -> None:
        out = op.finish(batch, clock()) if op.finish else batch
        publish.encode_messages(out, key).write.format("kafka").options(**kafka_options).save()

    writer = result.writeStream.queryName(f"{op.name}_kafka").outputMode(op.mode).option(
        "checkpointLocation", checkpoint
    ).foreachBatch(send)
    return _trigger(writer, op.trigger_seconds, False).start()
