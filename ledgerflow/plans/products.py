"""Product analytics over account documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import is_valid_key
from ledgerflow.operators.aggregates import grouped_count
from ledgerflow.operators.ranking import top_k, top_k_per_group
from ledgerflow.operators.windows import in_window_containing, tumbling_counts
from ledgerflow.plans import sql_views as _v

WINDOW_SECONDS = 300
TOP_K = 3


def product_relative_reach(accounts: DataFrame) -> DataFrame:
    """Occurrences of each product over all account events (no key filter).

    Each array element of each event counts; names compare exactly and a
    NULL element is a group of its own.  Columns: product, count.
    """
    products = accounts.select(F.explode("products").alias("product"))
    return grouped_count(products, "product")


def _keyed_products(accounts: DataFrame) -> DataFrame:
    return accounts.where(is_valid_key("document_id") & F.col("event_time").isNotNull())


def trending_list_of_products(
    accounts: DataFrame, now=None, window_seconds: int = WINDOW_SECONDS, k: int = TOP_K
) -> DataFrame:
    """Top k products by occurrences in the event-time window holding ``now``.

    Columns: product, count, index (1..k).
    """
    current = _keyed_products(accounts).where(
        in_window_containing("event_time", now, window_seconds)
    )
    counts = grouped_count(current.select(F.explode("products").alias("product")), "product")
    return top_k(counts, "count", "product", k)


def product_window_counts(accounts: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Product occurrences per epoch-aligned event-time window.

    Columns: window_start, window_end, product, count.
    """
    items = _keyed_products(accounts).select(
        "event_time", F.explode("products").alias("product")
    )
    return tumbling_counts(items, "event_time", "product", window_seconds)


def trending_products_every_window(
    accounts: DataFrame, window_seconds: int = WINDOW_SECONDS, k: int = TOP_K
) -> DataFrame:
    """Top k products of every window.  Columns: window_start, window_end,
    product, count, index."""
    counts = product_window_counts(accounts, window_seconds)
    return top_k_per_group(counts, ["window_start"], "count", "product", k)


def product_reach_current(account_state: DataFrame) -> DataFrame:
    """Distinct live accounts holding each product and their share of all
    live account documents.  Columns: product, accounts, share."""
    live = account_state.select("doc_id", "products")
    total = live.agg(F.count(F.lit(1)).alias("_live"))
    held = (
        live.select("doc_id", F.explode(F.array_distinct("products")).alias("product"))
        .where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    # The number of live documents is a scalar subquery, evaluated once.
    return held.select("product", "accounts", (F.col("accounts") / total.scalar()).alias("share"))


def product_pairs(account_state: DataFrame) -> DataFrame:
    """Live accounts holding each unordered pair of distinct products.

    Pairs are formed inside one document's own product list, which is
    bounded by the product catalogue, never across documents.
    Columns: product_a, product_b, accounts.
    """
    distinct = account_state.select(
        "doc_id",
        F.array_sort(F.array_distinct(F.filter("products", lambda p: p.isNotNull()))).alias("ps"),
    )
    a = distinct.select("doc_id", "ps", F.posexplode("ps").alias("ia", "product_a"))
    pairs = a.select(
        "doc_id",
        "product_a",
        F.explode(F.slice("ps", F.col("ia") + 2, F.size("ps"))).alias("product_b"),
    )
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("accounts"))


# DuckDB SQL over the archived feed tables stating the same result; the tests compare the two.
_KEYED = f"(SELECT * FROM {_v.ACCOUNTS} WHERE {_v.valid_key('document_id')} AND event_time IS NOT NULL)"

PRODUCT_RELATIVE_REACH_SQL = f"""
SELECT product, count(*) AS count
FROM (SELECT unnest(products) AS product FROM {_v.ACCOUNTS} WHERE products IS NOT NULL)
GROUP BY product"""

TRENDING_LIST_OF_PRODUCTS_SQL = f"""
WITH c AS (
  SELECT product, count(*) AS count
  FROM (SELECT unnest(products) AS product FROM {_KEYED}
        WHERE {_v.in_window_containing('event_time', _v.CLOCK)} AND products IS NOT NULL)
  GROUP BY product)
SELECT product, count, CAST(row_number() OVER (ORDER BY count DESC, product ASC NULLS LAST) AS INTEGER) AS "index"
FROM c ORDER BY count DESC, product ASC NULLS LAST LIMIT 3"""

PRODUCT_WINDOW_COUNTS_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, product, count(*) AS count
FROM (SELECT {_v.window_start('event_time')} AS ws, unnest(products) AS product
      FROM {_KEYED} WHERE products IS NOT NULL)
GROUP BY ws, product"""

TRENDING_PRODUCTS_EVERY_WINDOW_SQL = f"""
SELECT * FROM (
  SELECT window_start, window_end, product, count,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, product ASC NULLS LAST) AS INTEGER) AS "index"
  FROM ({PRODUCT_WINDOW_COUNTS_SQL}))
WHERE "index" <= 3"""


def _live_accounts_sql() -> str:
    from ledgerflow.plans.documents import ACCOUNT_CURRENT_STATE_SQL

    return f"({ACCOUNT_CURRENT_STATE_SQL})"


PRODUCT_REACH_CURRENT_SQL = f"""
SELECT product, count(*) AS accounts, count(*) / (SELECT count(*) FROM {_live_accounts_sql()}) AS share
FROM (SELECT DISTINCT doc_id, unnest(products) AS product FROM {_live_accounts_sql()})
WHERE product IS NOT NULL GROUP BY product"""

PRODUCT_PAIRS_SQL = f"""
WITH p AS (SELECT DISTINCT doc_id, unnest(products) AS product FROM {_live_accounts_sql()})
SELECT a.product AS product_a, b.product AS product_b, count(*) AS accounts
FROM p a JOIN p b ON a.doc_id = b.doc_id AND a.product < b.product
WHERE a.product IS NOT NULL AND b.product IS NOT NULL
GROUP BY a.product, b.product"""
