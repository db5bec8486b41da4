"""Running totals of change events per feed.

Events are counted, not documents: an insert and a later update of one
document count twice, a delete (no document) counts zero, and redelivered
or repeated records count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.functions.columns import is_valid_key
from ledgerflow.operators.aggregates import global_count
from ledgerflow.plans import sql_views as _v


def customers_count(customers: DataFrame) -> DataFrame:
    """Customer events whose document carries a usable ``_id``: ``COUNT``."""
    return global_count(customers.where(is_valid_key("document_id")))


def transactions_count(trades: DataFrame) -> DataFrame:
    """Trade events whose document names an account: ``COUNT``."""
    return global_count(trades.where(is_valid_key("account_id")))


def accounts_count(accounts: DataFrame) -> DataFrame:
    """Account events whose document carries a usable ``_id``: ``COUNT``."""
    return global_count(accounts.where(is_valid_key("document_id")))


# DuckDB SQL over the archived feed tables stating the same result; the tests compare the two.
CUSTOMERS_COUNT_SQL = f"SELECT count(*) AS \"COUNT\" FROM {_v.CUSTOMERS} WHERE {_v.valid_key('document_id')}"
TRANSACTIONS_COUNT_SQL = f"SELECT count(*) AS \"COUNT\" FROM {_v.TRADES} WHERE {_v.valid_key('account_id')}"
ACCOUNTS_COUNT_SQL = f"SELECT count(*) AS \"COUNT\" FROM {_v.ACCOUNTS} WHERE {_v.valid_key('document_id')}"

# Non-NULL raw messages of the trade feed, repeats included: what a replay
# of the feed from JSON-lines files must deliver.
REPLAYED_VALUES_SQL = "SELECT value FROM trade_feed WHERE value IS NOT NULL"

# Every archived record of the trade topic, as a subscription from the
# earliest offset delivers it.
SUBSCRIBED_TRADE_RECORDS_SQL = (
    "SELECT topic, kafka_partition, kafka_offset, value, timezone('UTC', broker_ts) AS broker_ts FROM trade_feed"
)
