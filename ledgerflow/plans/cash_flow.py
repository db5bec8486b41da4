"""Net cash flow of accounts: trade totals with buys negated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import is_valid_key, signed_total
from ledgerflow.operators.running import running_aggregates
from ledgerflow.plans import sql_views as _v


def _named(trades: DataFrame) -> DataFrame:
    return trades.where(is_valid_key("account_id"))


def net_wealth(trades: DataFrame) -> DataFrame:
    """Per account text: sum of totals, buys negated, NULL totals skipped.

    Every event counts, repeats included.  Columns: account_id, total.
    """
    return (
        _named(trades)
        .groupBy("account_id")
        .agg(F.sum(signed_total("transaction_code", "total")).alias("total"))
    )


def net_wealth_as_of(trades: DataFrame, as_of) -> DataFrame:
    """:func:`net_wealth` over events at or before ``as_of``."""
    cut = trades.where(F.col("event_time") <= F.lit(as_of).cast("timestamp"))
    return net_wealth(cut)


def net_flow_by_symbol(trades: DataFrame) -> DataFrame:
    """Net cash flow per (account, symbol).  Columns: account_id, symbol, total."""
    return (
        _named(trades)
        .groupBy("account_id", "symbol")
        .agg(F.sum(signed_total("transaction_code", "total")).alias("total"))
    )


def account_running_net_flow(records: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Running net flow per account after each distinct trade record.

    Records are ordered per account by event time, broker time, partition
    and offset.  ``running_total`` is NULL while no signed total is known.
    Columns: kafka_partition, kafka_offset, account_id, event_time,
    signed_total, running_total.
    """
    base = _named(records).where(F.col("event_time").isNotNull()).select(
        "kafka_partition",
        "kafka_offset",
        "account_id",
        "event_time",
        "broker_ts",
        signed_total("transaction_code", "total").alias("signed_total"),
    )
    out = running_aggregates(
        base,
        key="account_id",
        order=["event_time", "broker_ts", "kafka_partition", "kafka_offset"],
        value="signed_total",
        kinds=("n", "sum"),
        bucket_seconds=bucket_seconds,
    )
    return out.select(
        "kafka_partition",
        "kafka_offset",
        "account_id",
        "event_time",
        "signed_total",
        F.when(F.col("n_signed_total") > 0, F.col("sum_signed_total")).alias("running_total"),
    )


# DuckDB SQL over the archived feed tables stating the same result; the tests compare the two.
_NAMED = f"(SELECT * FROM {_v.TRADES} WHERE {_v.valid_key('account_id')})"

NET_WEALTH_SQL = f"SELECT account_id, sum({_v.signed_total()}) AS total FROM {_NAMED} GROUP BY account_id"

NET_WEALTH_AS_OF_SQL = f"""
SELECT account_id, sum({_v.signed_total()}) AS total FROM {_NAMED}
WHERE event_time <= {_v.replay_clock('trade_feed')} GROUP BY account_id"""

NET_FLOW_BY_SYMBOL_SQL = (
    f"SELECT account_id, symbol, sum({_v.signed_total()}) AS total FROM {_NAMED} GROUP BY account_id, symbol"
)

ACCOUNT_RUNNING_NET_FLOW_SQL = f"""
SELECT kafka_partition, kafka_offset, account_id, event_time, signed_total,
  sum(signed_total) OVER (PARTITION BY account_id
    ORDER BY event_time, broker_ts, kafka_partition, kafka_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM (SELECT *, {_v.signed_total()} AS signed_total FROM {_v.TRADE_RECORDS}
      WHERE {_v.valid_key('account_id')} AND event_time IS NOT NULL)"""
