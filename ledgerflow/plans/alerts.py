"""Per-account trade baselines and large-purchase (z-score) alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import format_alert_time, is_valid_key, z_score
from ledgerflow.plans import sql_views as _v
from ledgerflow.operators.aggregates import moments
from ledgerflow.operators.running import (
    running_aggregates,
    sample_mean_std,
    strictly_earlier_aggregates,
    with_centre,
)

# Alerting parameters: the z-score threshold, the history a baseline needs
# (strictly more transactions than this) and how recent it must be.
Z_THRESHOLD = 1.65
MIN_TRANSACTIONS = 3
FRESHNESS = dt.timedelta(minutes=20)
# Allowed lateness of buys on a stream.
BUY_LATENESS = dt.timedelta(minutes=5)

RECORD_ORDER = ["event_time", "broker_ts", "kafka_partition", "kafka_offset"]


def _ts(now):
    return F.lit(now).cast("timestamp")


def transaction_stats(trades: DataFrame) -> DataFrame:
    """Per account text (NULL and 'null' are groups): count, mean and sample
    deviation of non-NULL totals over every code, and the latest event time.

    Columns: account_id, transactions_count, mean_total, stddev_total,
    last_updated.
    """
    return moments(trades, "account_id", "total", "event_time")


def qualifying(stats: DataFrame, now, min_transactions: int = MIN_TRANSACTIONS,
               freshness: dt.timedelta = FRESHNESS) -> DataFrame:
    """Baselines with more than ``min_transactions`` and updated less than
    ``freshness`` before ``now`` (both strict)."""
    return stats.where(
        (F.col("transactions_count") > min_transactions)
        & (F.col("last_updated") > _ts(now) - F.lit(freshness))
    )


def fresh_baselines(trades: DataFrame, now, min_transactions: int = MIN_TRANSACTIONS,
                    freshness: dt.timedelta = FRESHNESS) -> DataFrame:
    """Baselines built from events at or before ``now`` that qualify for
    alerting at ``now``."""
    upto = trades.where(F.col("event_time") <= _ts(now))
    return qualifying(transaction_stats(upto), now, min_transactions, freshness)


def score_buys(trades: DataFrame, baselines: DataFrame) -> DataFrame:
    """Buys (code exactly 'buy') later than their account's baseline, with
    their z-score against it.

    The join is an equi-join on the account text (NULL never matches) with
    the one-sided time condition.  Baselines hold one row per account; AQE
    broadcasts them when their measured size allows it and otherwise splits
    a hot account's partition of the buys (skew join).
    """
    buys = trades.where(F.col("transaction_code") == "buy")
    b = baselines.select(
        F.col("account_id").alias("_b_account"),
        "transactions_count",
        "mean_total",
        "stddev_total",
        "last_updated",
    )
    joined = buys.join(
        b,
        (buys["account_id"] == b["_b_account"]) & (buys["event_time"] > b["last_updated"]),
        "inner",
    ).drop("_b_account")
    return joined.withColumn("z_score", z_score("total", "mean_total", "stddev_total"))


def high_risk_accounts(trades: DataFrame, now, threshold: float = Z_THRESHOLD,
                       min_transactions: int = MIN_TRANSACTIONS,
                       freshness: dt.timedelta = FRESHNESS) -> DataFrame:
    """Buys after an account's fresh baseline whose z-score is at least the
    threshold; one row per buy row, repeats included.

    Columns: account_id, total, z_score, transaction_time.
    """
    scored = score_buys(trades, fresh_baselines(trades, now, min_transactions, freshness))
    return alerts_from_scores(scored, threshold)


def alerts_from_scores(scored: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Alert rows from scored buys: z-score at least the threshold."""
    return scored.where(F.col("z_score") >= threshold).select(
        "account_id",
        "total",
        "z_score",
        format_alert_time("event_time").alias("transaction_time"),
    )


def buy_z_scores(records: DataFrame, now, min_transactions: int = MIN_TRANSACTIONS,
                 freshness: dt.timedelta = FRESHNESS) -> DataFrame:
    """Every buy record after its account's fresh baseline with its z-score,
    without a threshold.  Columns: kafka_partition, kafka_offset, account_id,
    total, mean_total, stddev_total, z_score."""
    scored = score_buys(records, fresh_baselines(records, now, min_transactions, freshness))
    return scored.select(
        "kafka_partition", "kafka_offset", "account_id", "total", "mean_total", "stddev_total", "z_score"
    )


def high_risk_account_summary(trades: DataFrame, now, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Per alerted account: alerts, highest z-score, largest total, first
    and last alert time."""
    scored = score_buys(trades, fresh_baselines(trades, now))
    flagged = scored.where(F.col("z_score") >= threshold)
    return flagged.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.max("z_score").alias("max_z_score"),
        F.max("total").alias("max_total"),
        F.min("event_time").alias("first_alert_time"),
        F.max("event_time").alias("last_alert_time"),
    )


def buy_z_scores_all_history(records: DataFrame, threshold: float = Z_THRESHOLD,
                             min_transactions: int = MIN_TRANSACTIONS) -> DataFrame:
    """Score each buy against all of its account's strictly earlier records.

    History statistics come from per (account, second) partial sums that are
    prefix-combined over the account's distinct seconds, so a hot account
    never sorts its rows in one task.  A zero deviation gives no row.
    Columns: kafka_partition, kafka_offset, account_id, total, history_count,
    z_score, event_time.
    """
    named = with_centre(records.where(is_valid_key("account_id") & F.col("event_time").isNotNull()), "account_id", "total")
    history = strictly_earlier_aggregates(
        named.where(F.col("total").isNotNull()), "account_id", "event_time", "offset"
    )
    buys = named.where((F.col("transaction_code") == "buy") & F.col("total").isNotNull())
    joined = buys.join(history, ["account_id", "event_time"], "inner")
    mean, std = sample_mean_std(
        F.col("history_count"), F.col("history_sum"), F.col("history_sq"),
        F.col("history_min"), F.col("history_max"),
    )
    scored = joined.where(F.col("history_count") > min_transactions).select(
        "kafka_partition",
        "kafka_offset",
        "account_id",
        "total",
        "history_count",
        F.try_divide(F.col("offset") - mean, F.when(std > 0, std)).alias("z_score"),
        "event_time",
    )
    return scored.where(F.col("z_score") >= threshold)


def running_transaction_stats(records: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per distinct record, the account's count, mean and sample deviation of
    non-NULL totals so far (inclusive), in event-time order.  The text
    'null' is an account here; NULL accounts are left out.
    Columns: kafka_partition, kafka_offset, account_id, event_time,
    transactions_count, mean_total, stddev_total.
    """
    base = records.where(F.col("account_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "kafka_partition", "kafka_offset", "account_id", "event_time", "broker_ts", "total"
    )
    out = running_aggregates(
        with_centre(base, "account_id", "total"), "account_id", RECORD_ORDER, "offset", ("n", "sum", "sq", "min", "max"), bucket_seconds
    )
    n = F.col("n_offset")
    mean, std = sample_mean_std(n, F.col("sum_offset"), F.col("sq_offset"), F.col("min_offset"), F.col("max_offset"))
    return out.select(
        "kafka_partition",
        "kafka_offset",
        "account_id",
        "event_time",
        n.cast("bigint").alias("transactions_count"),
        (F.col("centre") + mean).alias("mean_total"),
        std.alias("stddev_total"),
    )


# DuckDB SQL over the archived feed tables stating the same result; the tests compare the two.
_CLOCK = _v.replay_clock("trade_feed")

TRANSACTION_STATS_SQL = f"""
SELECT account_id, count(total) AS transactions_count, avg(total) AS mean_total,
  stddev_samp(total) AS stddev_total, max(event_time) AS last_updated
FROM {_v.TRADES} GROUP BY account_id"""



def _fresh(view: str) -> str:
    return f"""
SELECT * FROM (
  SELECT account_id, count(total) AS transactions_count, avg(total) AS mean_total,
    stddev_samp(total) AS stddev_total, max(event_time) AS last_updated
  FROM {view} WHERE event_time <= {_CLOCK} GROUP BY account_id)
WHERE transactions_count > 3 AND last_updated > {_CLOCK} - INTERVAL 20 MINUTE"""


FRESH_BASELINES_SQL = _fresh(_v.TRADES)


def _scored(view: str) -> str:
    return f"""(SELECT t.*, b.transactions_count, b.mean_total, b.stddev_total, b.last_updated,
    CASE WHEN b.stddev_total <> 0 THEN (t.total - b.mean_total) / b.stddev_total END AS z_score
  FROM {view} t JOIN ({_fresh(view)}) b
    ON t.account_id = b.account_id AND t.event_time > b.last_updated
  WHERE t.transaction_code = 'buy')"""


HIGH_RISK_ACCOUNTS_SQL = f"""
SELECT account_id, total, z_score, strftime(event_time, '%d/%m/%Y %I:%M:%S %p') AS transaction_time
FROM {_scored(_v.TRADES)} WHERE z_score >= 1.65"""

BUY_Z_SCORES_SQL = f"""
SELECT kafka_partition, kafka_offset, account_id, total, mean_total, stddev_total, z_score
FROM {_scored(_v.TRADE_RECORDS)}"""

HIGH_RISK_ACCOUNT_SUMMARY_SQL = f"""
SELECT account_id, count(*) AS alerts, max(z_score) AS max_z_score, max(total) AS max_total,
  min(event_time) AS first_alert_time, max(event_time) AS last_alert_time
FROM {_scored(_v.TRADES)} WHERE z_score >= 1.65 GROUP BY account_id"""

BUY_Z_SCORES_ALL_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM {_v.TRADE_RECORDS}
           WHERE {_v.valid_key('account_id')} AND event_time IS NOT NULL),
h AS (
  SELECT b.kafka_partition, b.kafka_offset, b.account_id, b.total, b.event_time,
    count(p.total) AS history_count, avg(p.total) AS m, stddev_samp(p.total) AS s
  FROM r b JOIN r p ON p.account_id = b.account_id AND p.event_time < b.event_time AND p.total IS NOT NULL
  WHERE b.transaction_code = 'buy' AND b.total IS NOT NULL
  GROUP BY b.kafka_partition, b.kafka_offset, b.account_id, b.total, b.event_time)
SELECT kafka_partition, kafka_offset, account_id, total, history_count,
  (total - m) / s AS z_score, event_time
FROM h WHERE history_count > 3 AND s > 0 AND (total - m) / s >= 1.65"""

RUNNING_TRANSACTION_STATS_SQL = f"""
SELECT kafka_partition, kafka_offset, account_id, event_time,
  count(total) OVER w AS transactions_count,
  avg(total) OVER w AS mean_total,
  stddev_samp(total) OVER w AS stddev_total
FROM (SELECT * FROM {_v.TRADE_RECORDS} WHERE account_id IS NOT NULL AND event_time IS NOT NULL)
WINDOW w AS (PARTITION BY account_id ORDER BY event_time, broker_ts, kafka_partition, kafka_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
