"""Upkeep of the archived feeds: completeness of offsets, and erasure of personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import doc_id_from_key
from ledgerflow.plans import documents
from ledgerflow.plans import sql_views as _v
from ledgerflow.schemas import COLLECTIONS

PARTITION = ["topic", "kafka_partition"]

# Offsets of a partition that are ordered in one group.
OFFSETS = 1 << 16


def feed_offset_runs(raw: DataFrame, offsets: int = OFFSETS) -> DataFrame:
    """Unbroken runs of offsets per topic partition, and how many offsets are missing before each.

    Runs are found within blocks of ``offsets`` consecutive offsets, then
    joined where one block goes on in the next, so no task orders all
    records of a partition.  Repeated rows change nothing.  Columns: topic,
    kafka_partition, first_offset, last_offset, first_broker_ts,
    last_broker_ts, missing_before.
    """
    records = raw.groupBy(*PARTITION, "kafka_offset").agg(F.min("broker_ts").alias("at"))
    records = records.withColumn("block", F.floor(F.col("kafka_offset") / F.lit(offsets)))
    place = F.row_number().over(Window.partitionBy(*PARTITION, "block").orderBy("kafka_offset"))
    ends = [F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"),
            F.min_by("at", "kafka_offset").alias("first_at"), F.max_by("at", "kafka_offset").alias("last_at")]
    parts = records.withColumn("run", F.col("kafka_offset") - place).groupBy(*PARTITION, "block", "run").agg(*ends)

    by_offset = Window.partitionBy(*PARTITION).orderBy("first")
    parts = parts.withColumn("gap", F.col("first") - F.lag("last").over(by_offset) - 1)
    parts = parts.withColumn("run", F.count(F.when(F.col("gap") > 0, 1)).over(by_offset))
    runs = parts.groupBy(*PARTITION, "run").agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.min_by("first_at", "first").alias("first_broker_ts"),
        F.max_by("last_at", "first").alias("last_broker_ts"), F.coalesce(F.max("gap"), F.lit(0)).alias("missing_before"))
    return runs.drop("run")


FEED_OFFSET_RUNS_SQL = f"""
WITH r AS (SELECT topic, kafka_partition, kafka_offset, min(broker_ts) AS t FROM (
  {' UNION ALL '.join(f'SELECT topic, kafka_partition, kafka_offset, broker_ts FROM {c.table}' for c in COLLECTIONS.values())})
  GROUP BY ALL),
i AS (SELECT *, kafka_offset - row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS g FROM r)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
  arg_min(t, kafka_offset) AS first_broker_ts, arg_max(t, kafka_offset) AS last_broker_ts,
  coalesce(min(kafka_offset) - lag(max(kafka_offset)) OVER (PARTITION BY topic, kafka_partition ORDER BY min(kafka_offset)) - 1, 0)
    AS missing_before
FROM i GROUP BY topic, kafka_partition, g"""


def erase_documents(records: DataFrame, deleted: DataFrame) -> DataFrame:
    """An archived feed without the values of deleted documents.

    ``records`` are distinct records decoded with their ``value`` and
    ``msg_key``; ``deleted`` has the ``doc_id`` of deleted documents.  A
    record belongs to the document that its value names, or else its
    message key.  Delete events without a document stay, so that a replay
    still deletes.  All other values stay as they are.  Columns:
    kafka_partition, kafka_offset, topic, msg_key, value, broker_ts, erased.
    """
    owner = F.coalesce("doc_id", doc_id_from_key("msg_key"))
    rows = records.withColumn("owner", owner).join(deleted.select(F.col("doc_id").alias("gone")), F.col("owner") == F.col("gone"), "left")
    still_deletes = F.coalesce((F.col("operation_type") == "delete") & ~F.col("has_document"), F.lit(False))
    erased = F.col("gone").isNotNull() & F.col("value").isNotNull() & ~still_deletes
    return rows.select("kafka_partition", "kafka_offset", "topic", "msg_key", F.when(~erased, F.col("value")).alias("value"),
                       "broker_ts", erased.alias("erased"))


ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH gone AS (SELECT doc_id FROM ({documents.DELETED_DOCUMENTS_SQL}) WHERE topic = 'mongodb.oltp.customers'),
d AS {_v.CUSTOMER_RECORDS},
r AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM customer_feed),
j AS (SELECT r.*, coalesce(d.doc_id, nullif(regexp_extract(r.msg_key, '[0-9a-fA-F]{{24}}'), '')) AS id,
    r.value IS NOT NULL AND NOT coalesce(d.operation_type = 'delete' AND NOT d.has_document, false) AS personal
  FROM r JOIN d USING (kafka_partition, kafka_offset))
SELECT kafka_partition, kafka_offset, topic, msg_key,
  CASE WHEN personal AND id IN (SELECT doc_id FROM gone) THEN NULL ELSE value END AS value, broker_ts,
  coalesce(personal AND id IN (SELECT doc_id FROM gone), false) AS erased
FROM j"""
