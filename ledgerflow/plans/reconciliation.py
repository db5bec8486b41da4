"""Where an account's reported net cash flow comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import is_valid_key, signed_total
from ledgerflow.operators.state import EVENT_ORDER
from ledgerflow.plans import sql_views as _v

RECORD = ["kafka_partition", "kafka_offset"]
ARRIVAL = ["broker_ts", *RECORD]

# What the reconciliation needs of a decoded trade.
COLUMNS = [*ARRIVAL, "is_object", "doc_id", "operation_type", "event_token", "event_time", "account_id", "transaction_code", "total"]


def net_flow_reconciliation(trades: DataFrame) -> DataFrame:
    """Splits each account's net cash flow over all trade rows into live trades, repeats and old versions.

    A row is *live* if its record decides a live trade document.  It is
    *repeated* if it is a further copy of a record, or if its event stands
    in a live record or in one that arrived later.  All other rows are
    *superseded*.  The three sums add up to ``reported``.  ``trades`` are
    decoded rows, repeats included; they are read three times.  Columns:
    account_id, reported, live, repeated, superseded.
    """
    named = trades.where(is_valid_key("account_id"))
    records = named.groupBy(*RECORD).agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("broker_ts", "event_token", "account_id", "transaction_code", "total")))
    mergeable = trades.where(F.col("is_object") & F.col("doc_id").isNotNull() & F.col("event_time").isNotNull())
    last = mergeable.groupBy("doc_id").agg(F.max_by(F.struct("operation_type", *RECORD), F.struct(*EVENT_ORDER)).alias("last"))
    live = last.where(F.col("last.operation_type").isNull() | (F.col("last.operation_type") != "delete")).select(
        F.col("last.kafka_partition").alias("live_partition"), F.col("last.kafka_offset").alias("live_offset"))
    records = records.join(live, (F.col("kafka_partition") == F.col("live_partition")) & (F.col("kafka_offset") == F.col("live_offset")), "left")
    records = records.withColumn("is_live", F.col("live_offset").isNotNull())
    tokens = records.where("event_token is not null").groupBy(F.col("event_token").alias("token")).agg(
        F.max(F.struct(*ARRIVAL)).alias("latest"), F.bool_or("is_live").alias("stands"))
    judged = records.join(tokens, F.col("event_token") == F.col("token"), "left")
    again = F.coalesce(F.col("stands") | (F.struct(*ARRIVAL) < F.col("latest")), F.lit(False))
    flow, none = signed_total("transaction_code", "total"), F.lit(0.0)
    one_live, one_old = F.when(F.col("is_live"), flow), F.when(~F.col("is_live") & ~again, flow)
    copies = F.when(F.col("is_live") | ~again, F.col("copies") - 1).otherwise(F.col("copies"))
    sums = {"reported": flow * F.col("copies"), "live": one_live, "repeated": flow * copies, "superseded": one_old}
    return judged.groupBy("account_id").agg(*(F.coalesce(F.sum(value), none).alias(name) for name, value in sums.items()))


NET_FLOW_RECONCILIATION_SQL = f"""
WITH rows AS (SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset) AS copy, {_v.signed_total()} AS flow FROM {_v.TRADES}),
live AS (SELECT kafka_partition, kafka_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY event_time DESC, broker_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM rows WHERE copy = 1 AND is_object AND doc_id IS NOT NULL AND event_time IS NOT NULL)
  WHERE rn = 1 AND (operation_type IS NULL OR operation_type <> 'delete')),
named AS (SELECT r.*, l.kafka_offset IS NOT NULL AND copy = 1 AS is_live
  FROM rows r LEFT JOIN live l USING (kafka_partition, kafka_offset) WHERE {_v.valid_key('account_id')}),
judged AS (SELECT account_id, flow, CASE WHEN is_live THEN 'live'
    WHEN copy > 1 OR EXISTS (SELECT 1 FROM named o WHERE o.event_token = n.event_token AND (o.is_live
      OR (o.broker_ts, o.kafka_partition, o.kafka_offset) > (n.broker_ts, n.kafka_partition, n.kafka_offset))) THEN 'repeated'
    ELSE 'superseded' END AS part FROM named n)
SELECT account_id, coalesce(sum(flow), 0) AS reported, coalesce(sum(flow) FILTER (WHERE part = 'live'), 0) AS live,
  coalesce(sum(flow) FILTER (WHERE part = 'repeated'), 0) AS repeated,
  coalesce(sum(flow) FILTER (WHERE part = 'superseded'), 0) AS superseded
FROM judged GROUP BY account_id"""
