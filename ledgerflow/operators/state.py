"""Change-event merging: latest or first version per key, and version chains.

Latest/first versions use ``max_by``/``min_by`` over a struct ordering,
which Spark aggregates partially on the map side: a document with very
many updates never has all its events gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order of change events of one document: event time, then broker arrival.
EVENT_ORDER = ["event_time", "broker_ts", "kafka_partition", "kafka_offset"]


def _struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def latest_per_key(df: DataFrame, key: list[str], payload: list[str], order: list[str] = EVENT_ORDER) -> DataFrame:
    """One row per key: the payload of the row that is last in ``order``."""
    agg = df.groupBy(*key).agg(F.max_by(_struct(payload), _struct(order)).alias("_last"))
    return agg.select(*key, *[F.col(f"_last.{c}").alias(c) for c in payload])


def first_per_key(df: DataFrame, key: list[str], payload: list[str], order: list[str]) -> DataFrame:
    """One row per key: the payload of the row that is first in ``order``."""
    agg = df.groupBy(*key).agg(F.min_by(_struct(payload), _struct(order)).alias("_first"))
    return agg.select(*key, *[F.col(f"_first.{c}").alias(c) for c in payload])


def next_time(df: DataFrame, key: str, order: list[str], bucket_seconds: int = 3600) -> DataFrame:
    """Add ``next_time``: the ``order[0]`` time of the key's following row.

    Rows are shuffled once into (key, time bucket) groups and ordered inside
    them; the first time of each bucket comes from the same shuffled rows,
    so one key with very many rows is spread over its buckets instead of one
    task, and the input is read once.  ``order[0]`` must be a non-NULL
    timestamp column.
    """
    ts = order[0]
    s = F.unix_seconds(F.col(ts))
    b = df.withColumn("_bucket", F.floor(s / F.lit(bucket_seconds))).repartition(key, "_bucket")
    within = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c) for c in order])
    b = b.withColumn("_next_in", F.lead(F.col(ts)).over(within))
    firsts = b.groupBy(key, "_bucket").agg(F.min(ts).alias("_first"))
    following = Window.partitionBy(key).orderBy("_bucket")
    firsts = firsts.select(key, "_bucket", F.lead("_first").over(following).alias("_next_bucket"))
    joined = b.join(firsts, [key, "_bucket"], "inner")
    return joined.withColumn("next_time", F.coalesce("_next_in", "_next_bucket")).drop(
        "_bucket", "_next_in", "_next_bucket"
    )
