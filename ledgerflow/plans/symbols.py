"""Symbol analytics over trade events: trending, windows, prices, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import hour_start, is_valid_key
from ledgerflow.operators.aggregates import grouped_count
from ledgerflow.operators.ranking import top_k, top_k_per_group
from ledgerflow.operators.windows import in_window_containing, tumbling_counts
from ledgerflow.plans import sql_views as _v

WINDOW_SECONDS = 300
TOP_K = 3

# Tie-break order of ticks within a symbol: event time, then arrival.
TICK_ORDER = ["event_time", "broker_ts", "kafka_partition", "kafka_offset"]


def _timed_named(trades: DataFrame) -> DataFrame:
    return trades.where(is_valid_key("account_id") & F.col("event_time").isNotNull())


def trending_list_of_symbols(
    trades: DataFrame, now=None, window_seconds: int = WINDOW_SECONDS, k: int = TOP_K
) -> DataFrame:
    """Top k symbols by number of trades in the window holding ``now``.

    Columns: symbol, count, index.
    """
    current = _timed_named(trades).where(in_window_containing("event_time", now, window_seconds))
    return top_k(grouped_count(current, "symbol"), "count", "symbol", k)


def trending_symbols_by_value(
    trades: DataFrame, now=None, window_seconds: int = WINDOW_SECONDS, k: int = TOP_K
) -> DataFrame:
    """Top k symbols by traded value (sum of totals) in the window holding
    ``now``; symbols whose totals are all NULL are left out.

    Columns: symbol, traded_value, trades, index.
    """
    current = _timed_named(trades).where(in_window_containing("event_time", now, window_seconds))
    sums = (
        current.groupBy("symbol")
        .agg(F.sum("total").alias("traded_value"), F.count(F.lit(1)).alias("trades"))
        .where(F.col("traded_value").isNotNull())
    )
    return top_k(sums, "traded_value", "symbol", k)


def symbol_window_counts(trades: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Trades per (window, symbol).  Columns: window_start, window_end, symbol, count."""
    return tumbling_counts(_timed_named(trades), "event_time", "symbol", window_seconds)


def trending_symbols_every_window(
    trades: DataFrame, window_seconds: int = WINDOW_SECONDS, k: int = TOP_K
) -> DataFrame:
    """Top k symbols of every window.  Columns: window_start, window_end,
    symbol, count, index."""
    counts = symbol_window_counts(trades, window_seconds)
    return top_k_per_group(counts, ["window_start"], "count", "symbol", k)


def active_accounts_per_window(trades: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Distinct trading accounts and trades per window.

    Distinct accounts are counted in two stages (distinct (window, account)
    pairs, then a count per window) so a window's partial state never
    holds its whole account set in one task.
    Columns: window_start, window_end, accounts, trades.
    """
    w = F.window("event_time", f"{window_seconds} seconds")
    per_account = _timed_named(trades).groupBy(w.alias("w"), "account_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_account.groupBy("w").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("trades")
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "accounts",
        "trades",
    )


def symbol_vwap_per_window(records: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Volume-weighted price per (symbol, window) over distinct records with
    a positive amount.  Columns: symbol, window_start, volume, vwap, ticks."""
    ticks = _timed_named(records).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & (F.col("amount") > 0)
    )
    w = F.window("event_time", f"{window_seconds} seconds")
    agg = ticks.groupBy("symbol", w.alias("w")).agg(
        F.sum(F.col("amount").cast("bigint")).alias("volume"),
        F.sum(F.col("price") * F.col("amount")).alias("_pv"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return agg.select(
        "symbol",
        F.col("w.start").alias("window_start"),
        "volume",
        (F.col("_pv") / F.col("volume")).alias("vwap"),
        "ticks",
    )


def symbol_price_bars(records: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Open, high, low, close and tick count per (symbol, window).

    Open and close are the prices of the first and last tick by event time,
    then broker time, partition and offset; ``min_by``/``max_by`` keep the
    aggregation partial, so no window's ticks are sorted in one task.
    Columns: symbol, window_start, open, high, low, close, ticks.
    """
    ticks = _timed_named(records).where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
    order = F.struct(*[F.col(c) for c in TICK_ORDER])
    w = F.window("event_time", f"{window_seconds} seconds")
    agg = ticks.groupBy("symbol", w.alias("w")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return agg.select(
        "symbol", F.col("w.start").alias("window_start"), "open", "high", "low", "close", "ticks"
    )


def symbol_daily_bars(records: DataFrame) -> DataFrame:
    """Daily open, high, low and close price, traded quantity and tick count
    per symbol and UTC day, over the same ticks as the 5-minute bars.
    Columns: symbol, day, open, high, low, close, volume, ticks."""
    ticks = _timed_named(records).where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
    order = F.struct(*[F.col(c) for c in TICK_ORDER])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / F.lit(86_400)).cast("int"))
    return ticks.groupBy("symbol", day.alias("day")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.coalesce(F.sum(F.col("amount").cast("bigint")), F.lit(0)).alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    )


def latest_price_per_symbol(trades: DataFrame, now) -> DataFrame:
    """Last known price of each symbol as of ``now``.  Columns: symbol, price,
    price_time."""
    ticks = _timed_named(trades).where(
        F.col("symbol").isNotNull()
        & F.col("price").isNotNull()
        & (F.col("event_time") <= F.lit(now).cast("timestamp"))
    )
    order = F.struct(*[F.col(c) for c in TICK_ORDER])
    last = ticks.groupBy("symbol").agg(F.max_by(F.struct("price", "event_time"), order).alias("t"))
    return last.select("symbol", F.col("t.price").alias("price"), F.col("t.event_time").alias("price_time"))


def price_at_an_instant(trades: DataFrame) -> DataFrame:
    """One price tick per trade event that names an account, repeats included.

    Columns: symbol, price, clusterTime (the raw event-time text).
    """
    return trades.where(is_valid_key("account_id")).select(
        "symbol", "price", F.col("cluster_time").alias("clusterTime")
    )


def symbol_activity(records: DataFrame) -> DataFrame:
    """Per symbol over distinct records: trades, buys, sells, distinct
    accounts, bought and sold value, price range.

    Distinct accounts are counted from distinct (symbol, account) pairs,
    which a first aggregation produces with a map-side combine.
    """
    named = records.where(is_valid_key("account_id"))
    code = F.col("transaction_code")
    per_account = named.groupBy("symbol", "account_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(code == "buy", 1)).alias("buys"),
        F.count(F.when(code == "sell", 1)).alias("sells"),
        F.sum(F.when(code == "buy", F.col("total"))).alias("bought_value"),
        F.sum(F.when(code == "sell", F.col("total"))).alias("sold_value"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return per_account.groupBy("symbol").agg(
        F.sum("trades").alias("trades"),
        F.sum("buys").alias("buys"),
        F.sum("sells").alias("sells"),
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("bought_value"), F.lit(0.0)).alias("bought_value"),
        F.coalesce(F.sum("sold_value"), F.lit(0.0)).alias("sold_value"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def hourly_symbol_flow(records: DataFrame) -> DataFrame:
    """Bought and sold value and net flow per (symbol, UTC hour) over
    distinct records.  Columns: symbol, hour_start, bought_value,
    sold_value, net_value, trades."""
    ticks = _timed_named(records).where(F.col("symbol").isNotNull())
    code = F.col("transaction_code")
    agg = ticks.groupBy("symbol", hour_start("event_time").alias("hour_start")).agg(
        F.coalesce(F.sum(F.when(code == "buy", F.col("total"))), F.lit(0.0)).alias("bought_value"),
        F.coalesce(F.sum(F.when(code == "sell", F.col("total"))), F.lit(0.0)).alias("sold_value"),
        F.count(F.lit(1)).alias("trades"),
    )
    return agg.select(
        "symbol",
        "hour_start",
        "bought_value",
        "sold_value",
        (F.col("sold_value") - F.col("bought_value")).alias("net_value"),
        "trades",
    )


# DuckDB SQL over the archived feed tables stating the same result; the tests compare the two.
_CLOCK = _v.replay_clock("trade_feed")
_NAMED_TIMED = f"(SELECT * FROM {_v.TRADES} WHERE {_v.valid_key('account_id')} AND event_time IS NOT NULL)"
_NAMED_TIMED_RECORDS = (
    f"(SELECT * FROM {_v.TRADE_RECORDS} WHERE {_v.valid_key('account_id')} AND event_time IS NOT NULL)"
)

PRICE_AT_AN_INSTANT_SQL = f"""
SELECT symbol, price, cluster_time AS "clusterTime" FROM {_v.TRADES} WHERE {_v.valid_key('account_id')}"""

TRENDING_LIST_OF_SYMBOLS_SQL = f"""
WITH c AS (
  SELECT symbol, count(*) AS count FROM {_NAMED_TIMED}
  WHERE {_v.in_window_containing('event_time', _v.CLOCK)} GROUP BY symbol)
SELECT symbol, count, CAST(row_number() OVER (ORDER BY count DESC, symbol ASC NULLS LAST) AS INTEGER) AS "index"
FROM c ORDER BY count DESC, symbol ASC NULLS LAST LIMIT 3"""

TRENDING_SYMBOLS_BY_VALUE_SQL = f"""
WITH c AS (
  SELECT symbol, sum(total) AS traded_value, count(*) AS trades FROM {_NAMED_TIMED}
  WHERE {_v.in_window_containing('event_time', _CLOCK)} GROUP BY symbol HAVING sum(total) IS NOT NULL)
SELECT symbol, traded_value, trades,
  CAST(row_number() OVER (ORDER BY traded_value DESC, symbol ASC NULLS LAST) AS INTEGER) AS "index"
FROM c ORDER BY traded_value DESC, symbol ASC NULLS LAST LIMIT 3"""

SYMBOL_WINDOW_COUNTS_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, symbol, count(*) AS count
FROM (SELECT {_v.window_start('event_time')} AS ws, symbol FROM {_NAMED_TIMED})
GROUP BY ws, symbol"""

TRENDING_SYMBOLS_EVERY_WINDOW_SQL = f"""
SELECT * FROM (
  SELECT window_start, window_end, symbol, count,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, symbol ASC NULLS LAST) AS INTEGER) AS "index"
  FROM ({SYMBOL_WINDOW_COUNTS_SQL}))
WHERE "index" <= 3"""

ACTIVE_ACCOUNTS_PER_WINDOW_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end,
  count(DISTINCT account_id) AS accounts, count(*) AS trades
FROM (SELECT {_v.window_start('event_time')} AS ws, account_id FROM {_NAMED_TIMED})
GROUP BY ws"""

SYMBOL_VWAP_PER_WINDOW_SQL = f"""
SELECT symbol, ws AS window_start, sum(amount)::BIGINT AS volume,
  sum(price * amount) / sum(amount) AS vwap, count(*) AS ticks
FROM (SELECT {_v.window_start('event_time')} AS ws, * FROM {_NAMED_TIMED_RECORDS}
      WHERE symbol IS NOT NULL AND price IS NOT NULL AND amount > 0)
GROUP BY symbol, ws"""

SYMBOL_PRICE_BARS_SQL = f"""
SELECT symbol, ws AS window_start,
  arg_min(price, (event_time, broker_ts, kafka_partition, kafka_offset)) AS open,
  max(price) AS high, min(price) AS low,
  arg_max(price, (event_time, broker_ts, kafka_partition, kafka_offset)) AS close,
  count(*) AS ticks
FROM (SELECT {_v.window_start('event_time')} AS ws, * FROM {_NAMED_TIMED_RECORDS}
      WHERE symbol IS NOT NULL AND price IS NOT NULL)
GROUP BY symbol, ws"""

LATEST_PRICE_PER_SYMBOL_SQL = f"""
SELECT symbol,
  arg_max(price, (event_time, broker_ts, kafka_partition, kafka_offset)) AS price,
  max(event_time) AS price_time
FROM {_NAMED_TIMED} WHERE symbol IS NOT NULL AND price IS NOT NULL AND event_time <= {_CLOCK}
GROUP BY symbol"""

SYMBOL_ACTIVITY_SQL = f"""
SELECT symbol, count(*) AS trades,
  count(*) FILTER (WHERE transaction_code = 'buy') AS buys,
  count(*) FILTER (WHERE transaction_code = 'sell') AS sells,
  count(DISTINCT account_id) AS accounts,
  coalesce(sum(total) FILTER (WHERE transaction_code = 'buy'), 0.0) AS bought_value,
  coalesce(sum(total) FILTER (WHERE transaction_code = 'sell'), 0.0) AS sold_value,
  min(price) AS min_price, max(price) AS max_price
FROM {_v.TRADE_RECORDS} WHERE {_v.valid_key('account_id')}
GROUP BY symbol"""

HOURLY_SYMBOL_FLOW_SQL = f"""
SELECT symbol, hour_start, bought_value, sold_value, sold_value - bought_value AS net_value, trades
FROM (
  SELECT symbol, date_trunc('hour', event_time) AS hour_start,
    coalesce(sum(total) FILTER (WHERE transaction_code = 'buy'), 0.0) AS bought_value,
    coalesce(sum(total) FILTER (WHERE transaction_code = 'sell'), 0.0) AS sold_value,
    count(*) AS trades
  FROM {_NAMED_TIMED_RECORDS} WHERE symbol IS NOT NULL
  GROUP BY symbol, date_trunc('hour', event_time))"""

SYMBOL_DAILY_BARS_SQL = f"""
SELECT symbol, CAST(event_time AS DATE) AS day,
  arg_min(price, (event_time, broker_ts, kafka_partition, kafka_offset)) AS open,
  max(price) AS high, min(price) AS low,
  arg_max(price, (event_time, broker_ts, kafka_partition, kafka_offset)) AS close,
  coalesce(sum(amount), 0)::BIGINT AS volume, count(*) AS ticks
FROM {_NAMED_TIMED_RECORDS} WHERE symbol IS NOT NULL AND price IS NOT NULL
GROUP BY symbol, CAST(event_time AS DATE)"""
