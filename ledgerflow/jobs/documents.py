"""Jobs that merge change events into document state, history and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.common import events, materialize, records
from ledgerflow.jobs.feeds_io import run_folder
from ledgerflow.plans import archive, documents, enrichment, landing
from ledgerflow.plans.quality import union_all
from ledgerflow.schemas import ACCOUNTS, COLLECTIONS, CUSTOMERS, TRADES, lightest_fields
from ledgerflow.session import use_utc
from ledgerflow.sources.decode import decode_feed
from ledgerflow.sources.tables import read_feed

_STATE_FIELDS = {
    "transactions": documents.TRADE_STATE_FIELDS,
    "accounts": ["account_id", "limit", "products"],
    "customers": ["username", "name", "email", "birthdate", "accounts", "active"],
}


def trade_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.trade_current_state(events(spark, tables_dir, TRADES, documents.TRADE_STATE_FIELDS))


def account_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.account_current_state(events(spark, tables_dir, ACCOUNTS, _STATE_FIELDS["accounts"]))


def customer_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.customer_current_state(events(spark, tables_dir, CUSTOMERS, _STATE_FIELDS["customers"]))


def trade_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per live trade document."""
    return trade_state(spark, tables_dir)


def account_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per live account document."""
    return account_state(spark, tables_dir)


def customer_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per live customer document."""
    return customer_state(spark, tables_dir)


def account_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net share quantity per account and symbol from live trade documents."""
    return documents.account_positions(trade_state(spark, tables_dir))


def account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of account documents."""
    return documents.account_history(events(spark, tables_dir, ACCOUNTS, _STATE_FIELDS["accounts"]))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of customer documents."""
    fields = ["username", "name", "email", "birthdate", "accounts"]
    return documents.customer_history(events(spark, tables_dir, CUSTOMERS, fields))


def deleted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of all three feeds whose latest change is a delete.

    Their ids are found and written first, so document text is fetched for
    these few only.
    """
    use_utc(spark)
    parts = []
    for c in COLLECTIONS.values():
        ids = run_folder(spark, f"deleted-{c.name}")
        documents.deleted_ids(events(spark, tables_dir, c, lightest_fields(c))).write.parquet(ids)
        decoded = decode_feed(read_feed(spark, tables_dir, c), c, document_as_text=True)
        deleted = decoded.join(spark.read.parquet(ids), "doc_id", "left_semi")
        parts.append(documents.deleted_documents(deleted.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])))
    return union_all(parts)


def live_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: documents seen, live and deleted."""
    parts = [
        documents.live_document_counts(events(spark, tables_dir, c, lightest_fields(c)))
        for c in COLLECTIONS.values()
    ]
    return union_all(parts)


def dedup_redelivered_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trade event token with its first delivery."""
    return documents.dedup_redelivered_trades(records(spark, tables_dir, TRADES, ["account_id"]))


def land_trade_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trade events, one per distinct decodable record."""
    return landing.land_trade_feed(records(spark, tables_dir, TRADES))


def land_account_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed account events, one per distinct decodable record."""
    return landing.land_account_feed(records(spark, tables_dir, ACCOUNTS))


def land_customer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed customer events, one per distinct decodable record."""
    return landing.land_customer_feed(records(spark, tables_dir, CUSTOMERS))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable records of all three feeds, for a dead-letter table."""
    use_utc(spark)
    parts = []
    for c in COLLECTIONS.values():
        decoded = decode_feed(read_feed(spark, tables_dir, c), c, lightest_fields(c), keep_value=True)
        bad = decoded.where("NOT is_object").dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
        parts.append(landing.quarantine(bad))
    return union_all(parts)


def enriched_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live trades with the account terms and owners valid at their time, written once for reuse."""
    trades = materialize(trade_state(spark, tables_dir))
    accounts = materialize(account_history(spark, tables_dir), "doc_id", "account_id", "account_limit", "products", "valid_from", "valid_to")
    customers = materialize(customer_history(spark, tables_dir), "doc_id", "account_ids", "valid_from", "valid_to")
    wide = enrichment.enriched_trades(trades, accounts, customers)
    path = run_folder(spark, "enriched-trades")
    wide.write.parquet(path)
    return spark.read.schema(wide.schema).parquet(path)


def erase_deleted_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new archive of the customer feed without the data of deleted customers; the old one stays as it is."""
    use_utc(spark)
    raw = read_feed(spark, tables_dir, CUSTOMERS)
    keep = ("topic", "kafka_partition", "kafka_offset", "broker_ts", "msg_key")
    decoded = decode_feed(raw, CUSTOMERS, lightest_fields(CUSTOMERS), keep=keep, keep_value=True)
    deleted = documents.deleted_ids(events(spark, tables_dir, CUSTOMERS, lightest_fields(CUSTOMERS)))
    rewritten = archive.erase_documents(decoded.dropDuplicates(["kafka_partition", "kafka_offset"]), deleted)
    path = run_folder(spark, "customer-feed-without-deleted")
    rewritten.write.parquet(path)
    return spark.read.schema(rewritten.schema).parquet(path)
