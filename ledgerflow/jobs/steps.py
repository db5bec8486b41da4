"""Single building blocks of the analytics, each run on its own over the
whole archived feeds: decoding, projections, filters, joins and column
functions.  They show what each step yields on real data and are the
pieces new analytics are assembled from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import columns as fx
from ledgerflow.jobs.common import events, materialize, resolve_now
from ledgerflow.jobs.feeds_io import run_folder
from ledgerflow.operators import sql as sqlops
from ledgerflow.operators.windows import in_window_containing
from ledgerflow.plans import alerts, publish
from ledgerflow.schemas import ACCOUNTS, CUSTOMERS, TRADES
from ledgerflow.session import use_utc
from ledgerflow.sources import decode, files
from ledgerflow.sources.tables import read_feed

_RECORD = ["kafka_partition", "kafka_offset"]


def _today(now):
    return F.to_date(F.lit(now).cast("timestamp"))


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade record decoded into typed envelope and document columns."""
    return events(spark, tables_dir, TRADES)


def decode_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account record decoded into typed envelope and document columns."""
    return events(spark, tables_dir, ACCOUNTS)


def decode_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer record decoded into typed envelope and document columns."""
    return events(spark, tables_dir, CUSTOMERS)


def scan_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trade messages as JSON lines, then scan them back: one row
    per line with its text in ``value``."""
    use_utc(spark)
    path = run_folder(spark, "json-lines")
    files.write_json_lines(read_feed(spark, tables_dir, TRADES), path)
    return files.scan_json_lines(spark, path)


def decode_stats_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode per-account statistics as flat JSON messages and decode the
    message values back into typed baseline rows."""
    stats = alerts.transaction_stats(events(spark, tables_dir, TRADES, ["account_id", "total"]))
    messages = publish.publish_transaction_stats_feed(stats)
    return decode.decode_stats_feed(messages.select("value"))


def project_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested document fields picked into flat, renamed columns."""
    t = events(spark, tables_dir, TRADES, ["account_id", "symbol", "price"])
    return t.select(*_RECORD, "account_id", "symbol", "price", F.col("cluster_time").alias("clusterTime"))


def filter_valid_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade records whose account is neither NULL nor the text 'null'."""
    t = events(spark, tables_dir, TRADES, ["account_id"])
    return t.where(fx.is_valid_key("account_id")).select(*_RECORD, "account_id")


def filter_buys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade records whose code is exactly 'buy'."""
    t = events(spark, tables_dir, TRADES, ["account_id", "transaction_code", "total"])
    return t.where(F.col("transaction_code") == "buy").select(*_RECORD, "account_id", "total", "event_time")


def filter_current_window(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Trade records in the 5-minute event-time window that holds ``now``."""
    now = resolve_now(spark, tables_dir, TRADES, now)
    t = events(spark, tables_dir, TRADES, ["account_id", "symbol"])
    return t.where(in_window_containing("event_time", now, 300)).select(*_RECORD, "symbol", "event_time")


def explode_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product element of each account record."""
    a = events(spark, tables_dir, ACCOUNTS, ["products"])
    return a.select(*_RECORD, F.posexplode("products").alias("position", "product"))


def join_after_baseline(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Buys joined with their account's fresh baseline when they come after
    it, with the baseline's statistics."""
    now = resolve_now(spark, tables_dir, TRADES, now)
    t = materialize(events(spark, tables_dir, TRADES, ["account_id", "transaction_code", "total"]),
                    *_RECORD, "account_id", "transaction_code", "total", "event_time")
    scored = alerts.score_buys(t, alerts.fresh_baselines(t, now))
    return scored.select(
        *_RECORD, "account_id", "total", "event_time", "transactions_count", "mean_total", "stddev_total", "last_updated"
    )


def event_time_from_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade record's clusterTime text and its event time."""
    t = events(spark, tables_dir, TRADES, ["account_id"])
    return t.select(*_RECORD, "cluster_time", "event_time")


def event_time_from_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time from the first ten digits of a 13-digit clusterTime (whole
    seconds), beside the millisecond conversion it always agrees with."""
    t = events(spark, tables_dir, TRADES, ["account_id"])
    seconds = F.substring("cluster_time", 1, 10)
    prefix = F.when(F.length("cluster_time") == 13, fx.event_time_from_millis(F.concat(seconds, F.lit("000"))))
    return t.select(*_RECORD, "cluster_time", "event_time", prefix.alias("event_time_from_prefix"))


def birth_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer record's birthdate milliseconds and UTC birth date."""
    c = events(spark, tables_dir, CUSTOMERS, ["birthdate"])
    return c.select(*_RECORD, "birthdate", fx.date_from_millis("birthdate").alias("birth_date"))


def signed_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade record's total with buys negated."""
    t = events(spark, tables_dir, TRADES, ["account_id", "transaction_code", "total"])
    return t.select(
        *_RECORD, "transaction_code", "total", fx.signed_total("transaction_code", "total").alias("signed_total")
    )


def age_years(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Each customer record's age in whole years as of the date of ``now``."""
    now = resolve_now(spark, tables_dir, CUSTOMERS, now)
    c = events(spark, tables_dir, CUSTOMERS, ["birthdate"])
    return c.select(*_RECORD, fx.age_years(fx.date_from_millis("birthdate"), _today(now)).alias("age"))


def age_band(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Each customer record's age band as of the date of ``now``."""
    now = resolve_now(spark, tables_dir, CUSTOMERS, now)
    c = events(spark, tables_dir, CUSTOMERS, ["birthdate"])
    age = fx.age_years(fx.date_from_millis("birthdate"), _today(now))
    return c.select(*_RECORD, fx.age_band(age).alias("age_range"))


def format_alert_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade record's event time as day-first, 12-hour alert text."""
    t = events(spark, tables_dir, TRADES, ["account_id"])
    return t.select(*_RECORD, "event_time", fx.format_alert_time("event_time").alias("transaction_time"))


def sql_over_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer events with a usable document id, counted by SQL text run
    over the decoded feed."""
    customers = events(spark, tables_dir, CUSTOMERS, ["_id"])
    return sqlops.sql_over_feed(
        spark,
        "SELECT count(*) AS `COUNT` FROM {feed} WHERE document_id IS NOT NULL AND document_id <> 'null'",
        feed=customers,
    )


# DuckDB SQL over the archived feed tables stating the same results; the
# tests compare the two.
def _sql() -> dict[str, str]:
    from ledgerflow.plans import sql_views as v
    from ledgerflow.plans.alerts import _fresh
    from ledgerflow.plans.demographics import age_band_sql, age_sql

    trade_clock, customer_clock = v.replay_clock("trade_feed"), v.replay_clock("customer_feed")
    age = age_sql(v.date_sql("birthdate"), customer_clock)
    return {
        "DECODE_TRANSACTIONS_SQL": f"SELECT * FROM {v.TRADES}",
        "DECODE_ACCOUNTS_SQL": f"SELECT * FROM {v.ACCOUNTS}",
        "DECODE_CUSTOMERS_SQL": f"SELECT * FROM {v.CUSTOMERS}",
        "PROJECT_NESTED_SQL": f'SELECT kafka_partition, kafka_offset, account_id, symbol, price, cluster_time AS "clusterTime" FROM {v.TRADES}',
        "FILTER_VALID_KEY_SQL": f"SELECT kafka_partition, kafka_offset, account_id FROM {v.TRADES} WHERE {v.valid_key('account_id')}",
        "FILTER_BUYS_SQL": f"SELECT kafka_partition, kafka_offset, account_id, total, event_time FROM {v.TRADES} WHERE transaction_code = 'buy'",
        "FILTER_CURRENT_WINDOW_SQL": f"SELECT kafka_partition, kafka_offset, symbol, event_time FROM {v.TRADES} WHERE {v.in_window_containing('event_time', trade_clock)}",
        "EXPLODE_PRODUCTS_SQL": f"""SELECT kafka_partition, kafka_offset, CAST(i - 1 AS INTEGER) AS position, products[i] AS product
FROM (SELECT *, generate_subscripts(products, 1) AS i FROM {v.ACCOUNTS} WHERE products IS NOT NULL)""",
        "JOIN_AFTER_BASELINE_SQL": f"""SELECT t.kafka_partition, t.kafka_offset, t.account_id, t.total, t.event_time,
  b.transactions_count, b.mean_total, b.stddev_total, b.last_updated
FROM {v.TRADES} t JOIN ({_fresh(v.TRADES)}) b ON t.account_id = b.account_id AND t.event_time > b.last_updated
WHERE t.transaction_code = 'buy'""",
        "EVENT_TIME_FROM_MILLIS_SQL": f"SELECT kafka_partition, kafka_offset, cluster_time, event_time FROM {v.TRADES}",
        "BIRTH_DATE_SQL": f"SELECT kafka_partition, kafka_offset, birthdate, {v.date_sql('birthdate')} AS birth_date FROM {v.CUSTOMERS}",
        "SIGNED_TOTAL_SQL": f"SELECT kafka_partition, kafka_offset, transaction_code, total, {v.signed_total()} AS signed_total FROM {v.TRADES}",
        "AGE_YEARS_SQL": f"SELECT kafka_partition, kafka_offset, {age} AS age FROM {v.CUSTOMERS}",
        "AGE_BAND_SQL": f"SELECT kafka_partition, kafka_offset, {age_band_sql(age)} AS age_range FROM {v.CUSTOMERS}",
        "FORMAT_ALERT_TIME_SQL": f"SELECT kafka_partition, kafka_offset, event_time, strftime(event_time, '%d/%m/%Y %I:%M:%S %p') AS transaction_time FROM {v.TRADES}",
    }


_SQL = _sql()
DECODE_TRANSACTIONS_SQL = _SQL["DECODE_TRANSACTIONS_SQL"]
DECODE_ACCOUNTS_SQL = _SQL["DECODE_ACCOUNTS_SQL"]
DECODE_CUSTOMERS_SQL = _SQL["DECODE_CUSTOMERS_SQL"]
PROJECT_NESTED_SQL = _SQL["PROJECT_NESTED_SQL"]
FILTER_VALID_KEY_SQL = _SQL["FILTER_VALID_KEY_SQL"]
FILTER_BUYS_SQL = _SQL["FILTER_BUYS_SQL"]
FILTER_CURRENT_WINDOW_SQL = _SQL["FILTER_CURRENT_WINDOW_SQL"]
EXPLODE_PRODUCTS_SQL = _SQL["EXPLODE_PRODUCTS_SQL"]
JOIN_AFTER_BASELINE_SQL = _SQL["JOIN_AFTER_BASELINE_SQL"]
EVENT_TIME_FROM_MILLIS_SQL = _SQL["EVENT_TIME_FROM_MILLIS_SQL"]
BIRTH_DATE_SQL = _SQL["BIRTH_DATE_SQL"]
SIGNED_TOTAL_SQL = _SQL["SIGNED_TOTAL_SQL"]
AGE_YEARS_SQL = _SQL["AGE_YEARS_SQL"]
AGE_BAND_SQL = _SQL["AGE_BAND_SQL"]
FORMAT_ALERT_TIME_SQL = _SQL["FORMAT_ALERT_TIME_SQL"]
