"""Landing: decoded, typed event tables and a dead-letter table.

Every distinct broker record goes to exactly one of the two: records whose
value is a JSON object land as typed rows (deletes with NULL document
fields); NULL values (tombstones) and invalid JSON go to quarantine with
the reason and the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import date_from_millis
from ledgerflow.plans import sql_views as _v

_RECORD = ["kafka_partition", "kafka_offset", "broker_ts"]


def _landed(records: DataFrame) -> DataFrame:
    return records.where(F.col("is_object"))


def land_trade_feed(records: DataFrame) -> DataFrame:
    """Typed trade events, one per distinct decodable record."""
    return _landed(records).select(
        *_RECORD,
        "operation_type",
        "doc_id",
        "cluster_time",
        "event_time",
        "account_id",
        "symbol",
        "transaction_code",
        F.col("amount").try_cast("int").alias("amount"),
        "price",
        "total",
        date_from_millis("date").alias("trade_date"),
    )


def land_account_feed(records: DataFrame) -> DataFrame:
    """Typed account events, one per distinct decodable record."""
    return _landed(records).select(
        *_RECORD,
        "operation_type",
        "doc_id",
        "document_id",
        "cluster_time",
        "event_time",
        "account_id",
        F.col("limit").alias("account_limit"),
        "products",
    )


def land_customer_feed(records: DataFrame) -> DataFrame:
    """Typed customer events, one per distinct decodable record."""
    return _landed(records).select(
        *_RECORD,
        "operation_type",
        "doc_id",
        "event_time",
        "username",
        "name",
        "address",
        "email",
        date_from_millis("birthdate").alias("birth_date"),
        F.col("accounts").alias("account_ids"),
        "active",
        "tier_and_details",
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Distinct records that cannot be decoded, with the reason.

    ``records`` are decoded with ``keep_value=True``.  Columns: topic,
    kafka_partition, kafka_offset, broker_ts, reason, raw_value.
    """
    bad = records.where(~F.col("is_object"))
    return bad.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        F.when(F.col("value").isNull(), F.lit("tombstone")).otherwise(F.lit("invalid_json")).alias("reason"),
        F.col("value").alias("raw_value"),
    )


# DuckDB SQL over the archived feed tables stating the same result; the tests compare the two.
LAND_TRADE_FEED_SQL = f"""
SELECT kafka_partition, kafka_offset, broker_ts, operation_type, doc_id, cluster_time, event_time,
  account_id, symbol, transaction_code, amount, price, total, {_v.date_sql('date')} AS trade_date
FROM {_v.TRADE_RECORDS} WHERE is_object"""

LAND_ACCOUNT_FEED_SQL = f"""
SELECT kafka_partition, kafka_offset, broker_ts, operation_type, doc_id, document_id, cluster_time,
  event_time, account_id, "limit" AS account_limit, products
FROM {_v.ACCOUNT_RECORDS} WHERE is_object"""

LAND_CUSTOMER_FEED_SQL = f"""
SELECT kafka_partition, kafka_offset, broker_ts, operation_type, doc_id, event_time, username, name,
  address, email, {_v.date_sql('birthdate')} AS birth_date, accounts AS account_ids, active, tier_and_details
FROM {_v.CUSTOMER_RECORDS} WHERE is_object"""

QUARANTINE_BAD_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT DISTINCT topic, kafka_partition, kafka_offset, timezone('UTC', broker_ts) AS broker_ts,
  CASE WHEN value IS NULL THEN 'tombstone' ELSE 'invalid_json' END AS reason, value AS raw_value
FROM {t} WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'"""
    for t in ("trade_feed", "account_feed", "customer_feed")
)
