"""Every batch job agrees row for row with its DuckDB SQL, on the
regular tables and on the small copy with nulls, repeats and broken records."""

from __future__ import annotations

import pytest

from ledgerflow.jobs import feeds
from ledgerflow.jobs.common import replay_clock
from ledgerflow.plans import alerts, cash_flow, demographics, event_counts, products, symbols
from ledgerflow.plans import archive, documents
from ledgerflow.plans import sql_views
from ledgerflow.schemas import ACCOUNTS, TRADES
from tests.compare import assert_same_rows


def at_replay_clock(job, sql, collection):
    """A job and its SQL with the middle of the archive in place of the clock, where there are trades to rank."""
    return (lambda spark, tables: job(spark, tables, replay_clock(spark, tables, collection)),
            sql.replace(sql_views.CLOCK, sql_views.replay_clock(collection.table)))


CASES = {
    "customers_count": (feeds.customers_count, event_counts.CUSTOMERS_COUNT_SQL),
    "transactions_count": (feeds.transactions_count, event_counts.TRANSACTIONS_COUNT_SQL),
    "accounts_count": (feeds.accounts_count, event_counts.ACCOUNTS_COUNT_SQL),
    "price_at_an_instant": (feeds.price_at_an_instant, symbols.PRICE_AT_AN_INSTANT_SQL),
    "product_relative_reach": (feeds.product_relative_reach, products.PRODUCT_RELATIVE_REACH_SQL),
    "net_wealth": (feeds.net_wealth, cash_flow.NET_WEALTH_SQL),
    "net_wealth_as_of": (feeds.net_wealth_as_of, cash_flow.NET_WEALTH_AS_OF_SQL),
    "net_flow_by_symbol": (feeds.net_flow_by_symbol, cash_flow.NET_FLOW_BY_SYMBOL_SQL),
    "account_running_net_flow": (feeds.account_running_net_flow, cash_flow.ACCOUNT_RUNNING_NET_FLOW_SQL),
    "trending_list_of_products": at_replay_clock(feeds.trending_list_of_products, products.TRENDING_LIST_OF_PRODUCTS_SQL, ACCOUNTS),
    "trending_list_of_symbols": at_replay_clock(feeds.trending_list_of_symbols, symbols.TRENDING_LIST_OF_SYMBOLS_SQL, TRADES),
    "trending_symbols_by_value": (feeds.trending_symbols_by_value, symbols.TRENDING_SYMBOLS_BY_VALUE_SQL),
    "age_demographic": (feeds.age_demographic, demographics.AGE_DEMOGRAPHIC_SQL),
    "transaction_stats": (feeds.transaction_stats, alerts.TRANSACTION_STATS_SQL),
    "fresh_baselines": (feeds.fresh_baselines, alerts.FRESH_BASELINES_SQL),
    "high_risk_accounts": (feeds.high_risk_accounts, alerts.HIGH_RISK_ACCOUNTS_SQL),
    "buy_z_scores": (feeds.buy_z_scores, alerts.BUY_Z_SCORES_SQL),
    "high_risk_account_summary": (feeds.high_risk_account_summary, alerts.HIGH_RISK_ACCOUNT_SUMMARY_SQL),
    "buy_z_scores_all_history": (feeds.buy_z_scores_all_history, alerts.BUY_Z_SCORES_ALL_HISTORY_SQL),
    "running_transaction_stats": (feeds.running_transaction_stats, alerts.RUNNING_TRANSACTION_STATS_SQL),
    "symbol_window_counts": (feeds.symbol_window_counts, symbols.SYMBOL_WINDOW_COUNTS_SQL),
    "trending_symbols_every_window": (feeds.trending_symbols_every_window, symbols.TRENDING_SYMBOLS_EVERY_WINDOW_SQL),
    "product_window_counts": (feeds.product_window_counts, products.PRODUCT_WINDOW_COUNTS_SQL),
    "trending_products_every_window": (feeds.trending_products_every_window, products.TRENDING_PRODUCTS_EVERY_WINDOW_SQL),
    "active_accounts_per_window": (feeds.active_accounts_per_window, symbols.ACTIVE_ACCOUNTS_PER_WINDOW_SQL),
    "symbol_vwap_per_window": (feeds.symbol_vwap_per_window, symbols.SYMBOL_VWAP_PER_WINDOW_SQL),
    "symbol_price_bars": (feeds.symbol_price_bars, symbols.SYMBOL_PRICE_BARS_SQL),
    "latest_price_per_symbol": (feeds.latest_price_per_symbol, symbols.LATEST_PRICE_PER_SYMBOL_SQL),
    "symbol_daily_bars": (feeds.symbol_daily_bars, symbols.SYMBOL_DAILY_BARS_SQL),
    "symbol_activity": (feeds.symbol_activity, symbols.SYMBOL_ACTIVITY_SQL),
    "hourly_symbol_flow": (feeds.hourly_symbol_flow, symbols.HOURLY_SYMBOL_FLOW_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_at_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)
