"""Declared schemas of the change feeds and of the statistics feed.

A change event is an envelope around the changed document.  Each collection
has one fixed document schema; undeclared fields are ignored on decode, a
field of the wrong JSON type decodes as NULL and its siblings survive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Document fields per collection, in the order they are declared.
TRADE_FIELDS: dict[str, DataType] = {
    "account_id": StringType(),
    "date": LongType(),
    "amount": LongType(),
    "transaction_code": StringType(),
    "symbol": StringType(),
    "price": DoubleType(),
    "total": DoubleType(),
}

ACCOUNT_FIELDS: dict[str, DataType] = {
    "_id": StringType(),
    "account_id": StringType(),
    "limit": IntegerType(),
    "products": ArrayType(StringType()),
}

CUSTOMER_FIELDS: dict[str, DataType] = {
    "_id": StringType(),
    "username": StringType(),
    "name": StringType(),
    "address": StringType(),
    "email": StringType(),
    "active": BooleanType(),
    "accounts": ArrayType(LongType()),
    "birthdate": LongType(),
    "tier_and_details": StringType(),
}

# Flat rows of the statistics feed that alerting reads.  Counts stay 64-bit
# on both the writing and the reading side.
STATS_SCHEMA = StructType(
    [
        StructField("account_id", StringType()),
        StructField("transactions_count", LongType()),
        StructField("mean_total", DoubleType()),
        StructField("stddev_total", DoubleType()),
        StructField("last_updated", TimestampType()),
    ]
)

# Raw broker records as archived: one row per record, the event as JSON text.
RAW_FEED_SCHEMA = StructType(
    [
        StructField("kafka_offset", LongType()),
        StructField("kafka_partition", IntegerType()),
        StructField("topic", StringType()),
        StructField("msg_key", StringType()),
        StructField("value", StringType()),
        StructField("broker_ts", TimestampType()),
    ]
)


@dataclass(frozen=True)
class Collection:
    """One MongoDB collection published as one change-feed topic."""

    name: str
    topic: str
    table: str
    fields: dict[str, DataType]


TRADES = Collection("transactions", "mongodb.oltp.transactions", "trade_feed", TRADE_FIELDS)
ACCOUNTS = Collection("accounts", "mongodb.oltp.accounts", "account_feed", ACCOUNT_FIELDS)
CUSTOMERS = Collection("customers", "mongodb.oltp.customers", "customer_feed", CUSTOMER_FIELDS)

COLLECTIONS: dict[str, Collection] = {c.name: c for c in (TRADES, ACCOUNTS, CUSTOMERS)}


def collection_for_topic(topic: str) -> Collection:
    """The collection whose documents a topic carries: the third dotted part."""
    parts = topic.split(".")
    if len(parts) < 3 or parts[2] not in COLLECTIONS:
        raise ValueError(f"unknown change-feed topic: {topic!r}")
    return COLLECTIONS[parts[2]]


def lightest_fields(collection: Collection) -> list[str]:
    """The one document field decoded by jobs that need only the envelope
    (operation, keys, event time): the collection's first declared field."""
    return [next(iter(collection.fields))]


def document_schema(collection: Collection, fields: list[str] | None = None) -> StructType:
    """Document struct for a collection, optionally pruned to some fields."""
    names = list(collection.fields) if fields is None else list(fields)
    unknown = [n for n in names if n not in collection.fields]
    if unknown:
        raise ValueError(f"{collection.name} documents declare no field {unknown}")
    return StructType([StructField(n, collection.fields[n]) for n in names])


def envelope_schema(collection: Collection, fields: list[str] | None = None) -> StructType:
    """Change-event envelope around a (possibly pruned) document struct."""
    return StructType(
        [
            StructField("_id", StructType([StructField("_data", StringType())])),
            StructField("clusterTime", StringType()),
            StructField("documentKey", StructType([StructField("_id", StringType())])),
            StructField("fullDocument", document_schema(collection, fields)),
            StructField("operationType", StringType()),
        ]
    )
