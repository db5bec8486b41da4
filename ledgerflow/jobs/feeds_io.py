"""Jobs that publish results as message feeds and read feeds back.

Files are written under the session's shared checkpoint folder
(``spark.checkpoint.dir``), one fresh folder per run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.common import events, materialize, resolve_now
from ledgerflow.jobs.feeds import ALERT_COLUMNS
from ledgerflow.plans import alerts, cash_flow, publish
from ledgerflow.schemas import TRADES
from ledgerflow.session import checkpoint_root
from ledgerflow.sources import files
from ledgerflow.sources.tables import read_feed
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

RESULT_DOCUMENT_SCHEMA = StructType([StructField("account_id", StringType()), StructField("total", DoubleType())])


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's files inside the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex}")


def publish_transaction_stats_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account statistics as keyed flat-JSON messages."""
    stats = alerts.transaction_stats(events(spark, tables_dir, TRADES, ["account_id", "total"]))
    return publish.publish_transaction_stats_feed(stats)


def publish_high_risk_alerts(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Large-buy alerts as keyed JSON messages."""
    now = resolve_now(spark, tables_dir, TRADES, now)
    found = alerts.high_risk_accounts(
        materialize(events(spark, tables_dir, TRADES, ["account_id", "transaction_code", "total"]), *ALERT_COLUMNS), now
    )
    return publish.publish_high_risk_alerts(found)


def stats_feed_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the statistics feed as JSON lines, read it back typed through a
    file stream (as the alert stream reads it) and return what arrived."""
    feed = publish_transaction_stats_feed(spark, tables_dir)
    folder = run_folder(spark, "stats-feed")
    path, sink, ckpt = (os.path.join(folder, p) for p in ("feed", "rows", "checkpoint"))
    files.write_json_lines(feed, path)
    query = (
        files.stream_stats_feed(spark, path)
        .writeStream.format("parquet")
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return spark.read.parquet(sink)


def replay_feed_from_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the trade feed from JSON-lines files through a file stream.

    The messages are written to several files, read by a streaming query
    one file per trigger until all are done, and the rows the stream
    delivered are returned.
    """
    folder = run_folder(spark, "replay")
    source, sink, ckpt = (os.path.join(folder, p) for p in ("source", "sink", "checkpoint"))
    files.write_json_lines(read_feed(spark, tables_dir, TRADES), source)
    stream = files.stream_json_lines(spark, source, files_per_trigger=1)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return spark.read.parquet(sink)


def load_result_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save net cash flow as multi-line JSON array documents, read it back."""
    result = cash_flow.net_wealth(events(spark, tables_dir, TRADES, ["account_id", "transaction_code", "total"]))
    path = run_folder(spark, "result-document")
    files.write_json_documents(result, path)
    return files.read_json_documents(spark, path, RESULT_DOCUMENT_SCHEMA)
