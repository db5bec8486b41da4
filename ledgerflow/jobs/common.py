"""Reading, decoding and the replay clock shared by the batch jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import Collection
from ledgerflow.session import checkpoint_root, use_utc
from ledgerflow.sources.decode import decode_feed
from ledgerflow.sources.tables import read_feed

# Columns that identify one broker record; rows equal in them are copies.
RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]


def events(spark: SparkSession, tables_dir: str, collection: Collection,
           fields: list[str] | None = None) -> DataFrame:
    """Decoded change events, one per archived row (repeats included)."""
    use_utc(spark)
    return decode_feed(read_feed(spark, tables_dir, collection), collection, fields)


def records(spark: SparkSession, tables_dir: str, collection: Collection,
            fields: list[str] | None = None) -> DataFrame:
    """Decoded change events, one per distinct broker record.

    Exact repeat rows are removed after decoding, so the shuffle carries
    the narrow typed columns instead of the JSON text; the de-duplication
    is an aggregate with a map-side combine.
    """
    return events(spark, tables_dir, collection, fields).dropDuplicates(RECORD_KEY)


def materialize(df: DataFrame, *columns: str) -> DataFrame:
    """Write a decoded intermediate once, as a reliable checkpoint in the
    shared checkpoint folder, and read it back; only ``columns`` when given.

    Plans that use one decoded feed in two branches (an aggregate and a
    join back, a prefix and a per-row pass) would otherwise parse the JSON
    text twice; the checkpoint holds only the narrow typed columns and also
    cuts the lineage, so a lost executor recomputes from it, not from the
    raw feed.
    """
    checkpoint_root(df.sparkSession)
    return (df.select(*columns) if columns else df).checkpoint(eager=True)


def replay_clock(spark: SparkSession, tables_dir: str, collection: Collection) -> dt.datetime:
    """Default ``now`` for replaying an archived feed: the midpoint of its
    broker-arrival span, in whole seconds (UTC).

    An archive has no live clock; its middle leaves history before and
    activity after the cut, which as-of analytics need.  Only the two
    extreme ``broker_ts`` values are read.
    """
    row = read_feed(spark, tables_dir, collection).agg(
        F.unix_seconds(F.min("broker_ts")).alias("lo"), F.unix_seconds(F.max("broker_ts")).alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return dt.datetime.fromtimestamp((row["lo"] + row["hi"]) // 2, dt.timezone.utc)


def resolve_now(spark: SparkSession, tables_dir: str, collection: Collection, now) -> dt.datetime:
    """``now`` as given, else the replay clock of the feed."""
    if now is None:
        return replay_clock(spark, tables_dir, collection)
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if isinstance(now, dt.datetime) and now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now
