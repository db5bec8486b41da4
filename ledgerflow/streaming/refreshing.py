"""Large-purchase alerts whose baselines are renewed every minute.

A buy is judged by its account's statistics over everything that had
arrived before the minute in which the buy arrived.  Each micro-batch adds
up its records per account and minute, puts the account's earlier
statistics in front, and takes running totals over the minutes.  Only these
sums meet per account, at most one row a minute, so a very active account
doesn't gather its records in one task.  The new statistics replace the
account's old ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.running import sample_mean_std
from ledgerflow.plans import sql_views as _v
from ledgerflow.plans.alerts import FRESHNESS, MIN_TRANSACTIONS, Z_THRESHOLD
from ledgerflow.schemas import TRADES
from ledgerflow.sources.decode import decode_feed
from ledgerflow.streaming import sinks

_BEFORE_ALL = -1  # the minute that stands for everything before the micro-batch


def arrived(trades: DataFrame) -> DataFrame:
    """The records that count, each once, with the ``minute`` in which they arrived."""
    records = trades.where("account_id is not null and broker_ts is not null").dropDuplicates(["kafka_partition", "kafka_offset"])
    return records.select("kafka_partition", "kafka_offset", "account_id", "total", "event_time", (F.col("transaction_code") == "buy").alias("bought"),
                          F.floor(F.unix_seconds("broker_ts") / 60).alias("minute"))


def sums_by_minute(records: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Statistics of each account and minute: ``n``, ``sum``, ``squares``, ``least``, ``most`` and ``newest``.

    ``totals`` are those of earlier micro-batches, and stand before the first
    minute.  Sums are those of the totals less the account's ``centre``, its
    first mean, so that squares of large, nearly equal values keep their digits.
    """
    total = F.col("total")
    minutes = records.groupBy("account_id", "minute").agg(
        F.count(total).alias("n"), F.avg(total).alias("mean"), (F.var_pop(total) * F.count(total)).alias("spread"),
        F.min(total).alias("least"), F.max(total).alias("most"), F.max("event_time").alias("newest"))
    if totals is not None:
        minutes = minutes.unionByName(totals.withColumn("minute", F.lit(_BEFORE_ALL).cast("bigint")))
    upto = Window.partitionBy("account_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shift = F.col("mean") - F.col("centre")
    return minutes.withColumn("centre", F.first("mean", ignorenulls=True).over(upto)).select(
        "account_id", "minute", "centre", "n", (F.col("n") * shift).alias("sum"), (F.col("spread") + F.col("n") * shift * shift).alias("squares"),
        "least", "most", "newest")


def new_totals(minutes: DataFrame) -> DataFrame:
    """Statistics of each account that the micro-batch has records of, over all its minutes and what came before."""
    added = minutes.groupBy("account_id").agg(
        F.max("minute").alias("last"), F.max("centre").alias("centre"), *(F.sum(name).alias(name) for name in ("n", "sum", "squares")),
        F.min("least").alias("least"), F.max("most").alias("most"), F.max("newest").alias("newest"))
    mean = F.try_divide("sum", "n")
    return added.where(F.col("last") > _BEFORE_ALL).select(
        "account_id", "n", (F.col("centre") + mean).alias("mean"), F.greatest(F.col("squares") - F.col("sum") * mean, F.lit(0.0)).alias("spread"),
        "least", "most", "newest")


def judged(records: DataFrame, minutes: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Alerts of one micro-batch, each buy judged by its account's statistics before the minute of its arrival.

    A baseline needs more than three totals and an event less than 20 minutes before the buy.
    """
    before = Window.partitionBy("account_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    known = {"centre": F.first("centre", ignorenulls=True), "n": F.sum("n"), "sum": F.sum("sum"), "squares": F.sum("squares"),
             "least": F.min("least"), "most": F.max("most"), "newest": F.max("newest")}
    baselines = minutes.select(F.col("account_id").alias("of"), F.col("minute").alias("at"),
                               *(value.over(before).alias(f"b_{name}") for name, value in known.items())).where(F.col("b_n") > MIN_TRANSACTIONS)
    mean, deviation = sample_mean_std(*(F.col(f"b_{name}") for name in ("n", "sum", "squares", "least", "most")))
    age = F.unix_micros("event_time") - F.unix_micros("b_newest")
    return (
        records.where("bought and total is not null and event_time is not null")
        .join(baselines, (F.col("account_id") == F.col("of")) & (F.col("minute") == F.col("at")))
        .where((age > 0) & (age < int(FRESHNESS.total_seconds() * 1_000_000)))
        .withColumn("z_score", F.try_divide(F.col("total") - F.col("b_centre") - mean, F.when(deviation > 0, deviation)))
        .where(F.col("z_score") >= threshold)
        .select("kafka_partition", "kafka_offset", "account_id", "total", "event_time", F.col("b_n").alias("transactions_count"),
                F.col("b_newest").alias("last_updated"), "z_score"))


def start_refreshing_alerts(trades_raw: DataFrame, sink_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start the detector on a raw trade stream; alerts go to ``sink_path``, once each.

    The stream must deliver records in order of arrival.  A micro-batch that
    is repeated after a failure starts from the same totals.
    """
    trades = decode_feed(trades_raw, TRADES, ["account_id", "transaction_code", "total"])
    path = os.path.join(checkpoint, "detector", "totals")

    def judge(batch: DataFrame, batch_id: int) -> None:
        records = arrived(batch).persist()
        minutes = sums_by_minute(records, sinks.read_changelog_before(batch.sparkSession, path, ["account_id"], batch_id)).persist()
        # The totals need each record once, so the records are decoded and kept before the alerts read them again.
        sinks.write_batch(new_totals(minutes), path, batch_id)
        sinks.write_batch(judged(records, minutes), sink_path, batch_id)
        minutes.unpersist()
        records.unpersist()

    writer = trades.writeStream.queryName("refreshing_baseline_alerts").option("checkpointLocation", checkpoint).foreachBatch(judge)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start()


REFRESHING_BASELINE_ALERTS_SQL = f"""
WITH r AS (SELECT * FROM {_v.TRADE_RECORDS} WHERE account_id IS NOT NULL),
b AS (SELECT b.kafka_partition, b.kafka_offset, b.account_id, b.total, b.event_time, count(r.total) AS transactions_count,
    max(r.event_time) AS last_updated, avg(r.total) AS mean, stddev_samp(r.total) AS deviation, min(r.total) = max(r.total) AS flat
  FROM r b JOIN r ON r.account_id = b.account_id AND r.broker_ts < date_trunc('minute', b.broker_ts)
  WHERE b.transaction_code = 'buy' AND b.total IS NOT NULL AND b.event_time IS NOT NULL
  GROUP BY ALL)
SELECT kafka_partition, kafka_offset, account_id, total, event_time, transactions_count, last_updated, (total - mean) / deviation AS z_score
FROM b WHERE transactions_count > 3 AND last_updated < event_time AND event_time - last_updated < INTERVAL 20 MINUTE
  AND NOT flat AND (total - mean) / deviation >= 1.65"""
