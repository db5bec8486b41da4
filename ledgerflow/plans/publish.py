"""Encoding results as keyed flat-JSON messages for downstream feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Timestamps in published JSON: ISO-8601 with the zone offset.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def encode_messages(df: DataFrame, key: str) -> DataFrame:
    """``key`` (text of the key column) and ``value`` (the row as flat JSON;
    NULL fields are left out).  Columns: key, value."""
    return df.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("value"),
    )


def publish_transaction_stats_feed(stats: DataFrame) -> DataFrame:
    """Statistics rows as messages keyed by account_id."""
    return encode_messages(stats, "account_id")


def publish_high_risk_alerts(alerts: DataFrame) -> DataFrame:
    """Alert rows as messages keyed by account_id."""
    return encode_messages(alerts, "account_id")
