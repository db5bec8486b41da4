"""Jobs over the trade, account and customer feeds: the core analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.common import events, materialize, records, resolve_now
from ledgerflow.plans import alerts, cash_flow, demographics, event_counts, products, reconciliation, symbols
from ledgerflow.schemas import ACCOUNTS, CUSTOMERS, TRADES

_TRADE_CORE = ["account_id", "transaction_code", "symbol", "price", "total"]

# What alerting and running statistics need of a decoded trade.
ALERT_COLUMNS = ["account_id", "transaction_code", "total", "event_time"]
_SCORE_COLUMNS = ["kafka_partition", "kafka_offset", *ALERT_COLUMNS]


def customers_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer events with a usable document ``_id``."""
    return event_counts.customers_count(events(spark, tables_dir, CUSTOMERS, ["_id"]))


def transactions_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade events that name an account."""
    return event_counts.transactions_count(events(spark, tables_dir, TRADES, ["account_id"]))


def accounts_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account events with a usable document ``_id``."""
    return event_counts.accounts_count(events(spark, tables_dir, ACCOUNTS, ["_id"]))


def price_at_an_instant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One price tick per trade event that names an account."""
    fields = ["account_id", "symbol", "price"]
    return symbols.price_at_an_instant(events(spark, tables_dir, TRADES, fields))


def product_relative_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product occurrences over all account events."""
    return products.product_relative_reach(events(spark, tables_dir, ACCOUNTS, ["products"]))


def net_wealth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net cash flow per account over all trade events."""
    fields = ["account_id", "transaction_code", "total"]
    return cash_flow.net_wealth(events(spark, tables_dir, TRADES, fields))


def net_flow_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each account's net cash flow comes from live trades, repeats and old versions."""
    trades = events(spark, tables_dir, TRADES, ["account_id", "transaction_code", "total"])
    return reconciliation.net_flow_reconciliation(materialize(trades, *reconciliation.COLUMNS))


def net_wealth_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Net cash flow per account up to ``as_of`` (default: the replay clock)."""
    as_of = resolve_now(spark, tables_dir, TRADES, as_of)
    fields = ["account_id", "transaction_code", "total"]
    return cash_flow.net_wealth_as_of(events(spark, tables_dir, TRADES, fields), as_of)


def net_flow_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net cash flow per account and symbol."""
    fields = ["account_id", "transaction_code", "symbol", "total"]
    return cash_flow.net_flow_by_symbol(events(spark, tables_dir, TRADES, fields))


def account_running_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running net flow per account after each distinct trade record."""
    fields = ["account_id", "transaction_code", "total"]
    return cash_flow.account_running_net_flow(
        materialize(records(spark, tables_dir, TRADES, fields), *_SCORE_COLUMNS, "broker_ts")
    )


def trending_list_of_products(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Top 3 products in the 5-minute window holding ``now`` (default: the clock)."""
    now = resolve_now(spark, tables_dir, ACCOUNTS, now or dt.datetime.now(dt.timezone.utc))
    return products.trending_list_of_products(
        events(spark, tables_dir, ACCOUNTS, ["_id", "products"]), now
    )


def trending_list_of_symbols(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Top 3 symbols by trades in the 5-minute window holding ``now`` (default: the clock)."""
    now = resolve_now(spark, tables_dir, TRADES, now or dt.datetime.now(dt.timezone.utc))
    return symbols.trending_list_of_symbols(
        events(spark, tables_dir, TRADES, ["account_id", "symbol"]), now
    )


def trending_symbols_by_value(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Top 3 symbols by traded value in the 5-minute window holding ``now``."""
    now = resolve_now(spark, tables_dir, TRADES, now)
    return symbols.trending_symbols_by_value(
        events(spark, tables_dir, TRADES, ["account_id", "symbol", "total"]), now
    )


def age_demographic(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Customer events per age band as of the date of ``now``."""
    now = resolve_now(spark, tables_dir, CUSTOMERS, now)
    return demographics.age_demographic(events(spark, tables_dir, CUSTOMERS, ["birthdate"]), now)


def transaction_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account baseline statistics over all trade events."""
    return alerts.transaction_stats(events(spark, tables_dir, TRADES, ["account_id", "total"]))


def fresh_baselines(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Baselines that qualify for alerting at ``now``."""
    now = resolve_now(spark, tables_dir, TRADES, now)
    return alerts.fresh_baselines(events(spark, tables_dir, TRADES, ["account_id", "total"]), now)


def high_risk_accounts(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Large-buy alerts against fresh baselines at ``now``."""
    now = resolve_now(spark, tables_dir, TRADES, now)
    fields = ["account_id", "transaction_code", "total"]
    return alerts.high_risk_accounts(materialize(events(spark, tables_dir, TRADES, fields), *ALERT_COLUMNS), now)


def buy_z_scores(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Every buy record after a fresh baseline with its z-score."""
    now = resolve_now(spark, tables_dir, TRADES, now)
    fields = ["account_id", "transaction_code", "total"]
    return alerts.buy_z_scores(materialize(records(spark, tables_dir, TRADES, fields), *_SCORE_COLUMNS), now)


def high_risk_account_summary(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Per alerted account: alert count, highest z-score and largest total."""
    now = resolve_now(spark, tables_dir, TRADES, now)
    fields = ["account_id", "transaction_code", "total"]
    return alerts.high_risk_account_summary(materialize(events(spark, tables_dir, TRADES, fields), *ALERT_COLUMNS), now)


def buy_z_scores_all_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buys scored against all earlier records of their account."""
    fields = ["account_id", "transaction_code", "total"]
    return alerts.buy_z_scores_all_history(materialize(records(spark, tables_dir, TRADES, fields), *_SCORE_COLUMNS))


def running_transaction_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-account statistics after each distinct trade record."""
    return alerts.running_transaction_stats(
        materialize(records(spark, tables_dir, TRADES, ["account_id", "total"]),
                    "kafka_partition", "kafka_offset", "account_id", "total", "event_time", "broker_ts")
    )


def symbol_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per symbol and 5-minute window."""
    return symbols.symbol_window_counts(events(spark, tables_dir, TRADES, ["account_id", "symbol"]))


def trending_symbols_every_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 symbols of every 5-minute window."""
    return symbols.trending_symbols_every_window(
        events(spark, tables_dir, TRADES, ["account_id", "symbol"])
    )


def product_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product occurrences per 5-minute window."""
    return products.product_window_counts(events(spark, tables_dir, ACCOUNTS, ["_id", "products"]))


def trending_products_every_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 products of every 5-minute window."""
    return products.trending_products_every_window(
        events(spark, tables_dir, ACCOUNTS, ["_id", "products"])
    )


def active_accounts_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trading accounts and trades per 5-minute window."""
    return symbols.active_accounts_per_window(events(spark, tables_dir, TRADES, ["account_id"]))


def symbol_vwap_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol and 5-minute window."""
    fields = ["account_id", "symbol", "price", "amount"]
    return symbols.symbol_vwap_per_window(records(spark, tables_dir, TRADES, fields))


def symbol_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low, close per symbol and 5-minute window."""
    fields = ["account_id", "symbol", "price"]
    return symbols.symbol_price_bars(records(spark, tables_dir, TRADES, fields))


def symbol_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open, high, low, close, volume and ticks per symbol."""
    fields = ["account_id", "symbol", "price", "amount"]
    return symbols.symbol_daily_bars(records(spark, tables_dir, TRADES, fields))


def latest_price_per_symbol(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Last known price of each symbol as of ``now``."""
    now = resolve_now(spark, tables_dir, TRADES, now)
    fields = ["account_id", "symbol", "price"]
    return symbols.latest_price_per_symbol(events(spark, tables_dir, TRADES, fields), now)


def symbol_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol trade activity over distinct records."""
    return symbols.symbol_activity(records(spark, tables_dir, TRADES, _TRADE_CORE))


def hourly_symbol_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bought and sold value per symbol and UTC hour."""
    fields = ["account_id", "transaction_code", "symbol", "total"]
    return symbols.hourly_symbol_flow(records(spark, tables_dir, TRADES, fields))
