"""Streaming landing, de-duplication and current-state upserts.

* Landing decodes each micro-batch, writes decodable records to the typed
  table and NULL or invalid values to the quarantine table.  A record that
  an earlier micro-batch has written is a repeat, however late it comes;
  every other record lands, however far its partition lags.  Each
  micro-batch writes its own folders, so a restart lands no record twice.
* Current state keeps, per micro-batch, the latest event of each document;
  the table is the latest of those by event order, so an older event never
  overrides a newer one however late it arrives, and deletes remove the
  document.
* Redelivered events (same event token at a new offset) are dropped by the
  tokens already written, so late events are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.state import EVENT_ORDER
from ledgerflow.plans import documents, landing
from ledgerflow.schemas import Collection, lightest_fields
from ledgerflow.sources.decode import decode_feed
from ledgerflow.streaming import sinks

RECORD_KEY = ["kafka_partition", "kafka_offset"]

_LAND = {
    "transactions": landing.land_trade_feed,
    "accounts": landing.land_account_feed,
    "customers": landing.land_customer_feed,
}


def _not_written(batch: DataFrame, keys: list[str], batch_id: int, *paths: str) -> DataFrame:
    """Rows whose keys no earlier micro-batch has written to ``paths``.

    Only key columns are read.  Offsets grow over time, so files with smaller
    offsets than the micro-batch's are skipped by their statistics.
    """
    lowest = batch.agg(F.min("kafka_offset")).first()[0] if "kafka_offset" in keys else None
    for path in paths:
        written = sinks.read_earlier(batch.sparkSession, path, batch_id)
        if written is not None:
            if lowest is not None:
                written = written.where(F.col("kafka_offset") >= lowest)
            batch = batch.join(written.select(*keys), keys, "left_anti")
    return batch


def start_landing(raw: DataFrame, collection: Collection, landed_path: str, quarantine_path: str,
                  checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Land a raw feed stream into a typed table and a quarantine table."""
    decoded = decode_feed(raw, collection, keep_value=True)
    land = _LAND[collection.name]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = _not_written(batch.dropDuplicates(RECORD_KEY), RECORD_KEY, batch_id, landed_path, quarantine_path).persist()
        try:
            sinks.write_batch(land(batch), landed_path, batch_id)
            sinks.write_batch(landing.quarantine(batch.where(~F.col("is_object"))), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    writer = decoded.writeStream.queryName(f"land_{collection.table}").option(
        "checkpointLocation", checkpoint
    ).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


_STATE_FIELDS = {
    "transactions": documents.TRADE_STATE_FIELDS,
    "accounts": ["account_id", "limit", "products"],
    "customers": ["username", "name", "email", "birthdate", "accounts", "active"],
}
_STATE_VIEW = {
    "transactions": documents.trade_current_state,
    "accounts": documents.account_current_state,
    "customers": documents.customer_current_state,
}


def start_current_state(raw: DataFrame, collection: Collection, changes_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Keep the latest event per document of each micro-batch under
    ``changes_path``; :func:`read_current_state` merges them."""
    fields = _STATE_FIELDS[collection.name]
    decoded = decode_feed(raw, collection, fields)
    keep = ["doc_id", "operation_type", *EVENT_ORDER, *fields]

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = documents.mergeable(batch).groupBy("doc_id").agg(
            F.max_by(F.struct(*keep[1:]), F.struct(*EVENT_ORDER)).alias("_e")
        )
        sinks.write_batch(latest.select("doc_id", "_e.*"), changes_path, batch_id)

    writer = decoded.writeStream.queryName(f"state_{collection.table}").option(
        "checkpointLocation", checkpoint
    ).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current_state(spark: SparkSession, collection: Collection, changes_path: str) -> DataFrame:
    """The current-state table: per document the newest event by event
    order across all micro-batches; deleted documents are absent."""
    changes = sinks.read_appended(spark, changes_path).withColumn("is_object", F.lit(True))
    return _STATE_VIEW[collection.name](changes)


def start_dedup_trades(raw: DataFrame, collection: Collection, path: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Append the first delivery of each event (by event token) and drop later ones."""
    decoded = decode_feed(raw, collection, lightest_fields(collection))
    events = decoded.where(F.col("is_object") & F.col("event_token").isNotNull())
    columns = ["kafka_partition", "kafka_offset", "broker_ts", "doc_id", "operation_type"]

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("event_token").agg(
            F.min_by(F.struct(*columns), F.struct("broker_ts", "kafka_partition", "kafka_offset")).alias("first"))
        sinks.write_batch(_not_written(firsts.select("event_token", "first.*"), ["event_token"], batch_id, path), path, batch_id)

    writer = events.writeStream.queryName(f"dedup_{collection.table}").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_late_side_output(raw: DataFrame, collection: Collection, late_path: str, marks_path: str,
                           checkpoint: str, lateness_seconds: int = 300,
                           available_now: bool = False) -> StreamingQuery:
    """Write records that arrive behind the event-time watermark to a side
    table instead of dropping them silently.

    The watermark of a micro-batch is the largest event time of all earlier
    micro-batches minus the allowed lateness, as Structured Streaming
    advances it.  Each micro-batch records its own largest event time under
    ``marks_path`` (one row per batch, kept once committed), so a replayed
    micro-batch sees the same watermark.
    """
    decoded = decode_feed(raw, collection, lightest_fields(collection))
    timed = decoded.where(F.col("event_time").isNotNull()).select(
        "kafka_partition", "kafka_offset", "broker_ts", "event_time"
    )
    spark = raw.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            previous = None
            if batch_id > 0:
                marks = spark.read.parquet(marks_path).where(F.col(sinks.BATCH_COLUMN) < batch_id)
                previous = marks.agg(F.max("max_event_time")).first()[0]
            if previous is not None:
                watermark = F.lit(previous).cast("timestamp") - F.expr(f"INTERVAL {lateness_seconds} SECONDS")
                late = batch.where(F.col("event_time") < watermark).select(
                    "*",
                    watermark.alias("watermark"),
                    (F.unix_seconds(watermark) - F.unix_seconds("event_time")).cast("bigint").alias("lateness_s"),
                )
                sinks.write_batch(late, late_path, batch_id)
            sinks.write_batch(batch.agg(F.max("event_time").alias("max_event_time")), marks_path, batch_id)
        finally:
            batch.unpersist()

    writer = timed.writeStream.queryName(f"late_{collection.table}").option(
        "checkpointLocation", checkpoint
    ).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


_HISTORY_FIELDS = {
    "accounts": ["account_id", "limit", "products"],
    "customers": ["username", "name", "email", "birthdate", "accounts"],
}
_HISTORY_VIEW = {
    "accounts": documents.account_history,
    "customers": documents.customer_history,
}


def start_version_log(raw: DataFrame, collection: Collection, versions_path: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Append every mergeable change event (with its token) of a stream to a
    version log; :func:`read_history` turns the log into validity
    intervals, closing each version at the next event of its document."""
    fields = _HISTORY_FIELDS[collection.name]
    decoded = decode_feed(raw, collection, fields)
    keep = ["doc_id", "event_token", "operation_type", *EVENT_ORDER, *fields]

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(documents.mergeable(batch).select(*keep), versions_path, batch_id)

    writer = decoded.writeStream.queryName(f"versions_{collection.table}").option(
        "checkpointLocation", checkpoint
    ).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_history(spark: SparkSession, collection: Collection, versions_path: str) -> DataFrame:
    """Version history with validity intervals from a version log."""
    log = sinks.read_appended(spark, versions_path).withColumn("is_object", F.lit(True))
    return _HISTORY_VIEW[collection.name](log)
