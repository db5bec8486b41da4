"""Current state, version history and deletions of documents, merged from
their change events.

Per document, events are ordered by event time, then broker arrival time,
partition and offset; the last one decides.  Redelivered and repeated
records change nothing, and an older event never overrides a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import date_from_millis, is_valid_key
from ledgerflow.operators.state import EVENT_ORDER, first_per_key, latest_per_key, next_time
from ledgerflow.plans import sql_views as _v

TRADE_STATE_FIELDS = ["account_id", "symbol", "transaction_code", "amount", "price", "total"]


def mergeable(events: DataFrame) -> DataFrame:
    """Events that can be merged: decodable, with a document id and a time."""
    return events.where(F.col("is_object") & F.col("doc_id").isNotNull() & F.col("event_time").isNotNull())


def _current(events: DataFrame, fields: list[str]) -> DataFrame:
    last = latest_per_key(mergeable(events), ["doc_id"], ["operation_type", "event_time", *fields])
    return last.where(F.col("operation_type").isNull() | (F.col("operation_type") != "delete"))


def trade_current_state(trades: DataFrame) -> DataFrame:
    """One row per live trade document.  Columns: doc_id, account_id, symbol,
    transaction_code, amount, price, total, event_time."""
    amount = F.col("amount").try_cast("int")
    return _current(trades, TRADE_STATE_FIELDS).withColumn("amount", amount).select("doc_id", *TRADE_STATE_FIELDS, "event_time")


def account_current_state(accounts: DataFrame) -> DataFrame:
    """One row per live account document.  Columns: doc_id, account_id,
    account_limit, products, event_time."""
    cur = _current(accounts, ["account_id", "limit", "products"])
    return cur.select(
        "doc_id", "account_id", F.col("limit").alias("account_limit"), "products", "event_time"
    )


def customer_current_state(customers: DataFrame) -> DataFrame:
    """One row per live customer document.  Columns: doc_id, username, name,
    email, birth_date, account_ids, active, event_time."""
    cur = _current(customers, ["username", "name", "email", "birthdate", "accounts", "active"])
    return cur.select(
        "doc_id",
        "username",
        "name",
        "email",
        date_from_millis("birthdate").alias("birth_date"),
        F.col("accounts").alias("account_ids"),
        "active",
        "event_time",
    )


def _versions(events: DataFrame, fields: list[str]) -> DataFrame:
    """Non-delete events with their validity interval, redeliveries of an
    event token collapsed to the first delivery."""
    usable = mergeable(events).where(F.col("event_token").isNotNull())
    first = first_per_key(
        usable,
        ["event_token"],
        ["doc_id", "operation_type", *EVENT_ORDER, *fields],
        ["broker_ts", "kafka_partition", "kafka_offset"],
    )
    chained = next_time(first, "doc_id", EVENT_ORDER)
    return chained.where(
        F.col("operation_type").isNull() | (F.col("operation_type") != "delete")
    ).select(
        "*",
        F.col("event_time").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.col("next_time").isNull().alias("is_current"),
    )


def account_history(accounts: DataFrame) -> DataFrame:
    """Version history of account documents.  Columns: doc_id, event_token,
    account_id, account_limit, products, valid_from, valid_to, is_current."""
    v = _versions(accounts, ["account_id", "limit", "products"])
    return v.select(
        "doc_id",
        "event_token",
        "account_id",
        F.col("limit").alias("account_limit"),
        "products",
        "valid_from",
        "valid_to",
        "is_current",
    )


def customer_history(customers: DataFrame) -> DataFrame:
    """Version history of customer documents.  Columns: doc_id, event_token,
    username, name, email, birth_date, account_ids, valid_from, valid_to,
    is_current."""
    v = _versions(customers, ["username", "name", "email", "birthdate", "accounts"])
    return v.select(
        "doc_id",
        "event_token",
        "username",
        "name",
        "email",
        date_from_millis("birthdate").alias("birth_date"),
        F.col("accounts").alias("account_ids"),
        "valid_from",
        "valid_to",
        "is_current",
    )


def deleted_ids(events: DataFrame) -> DataFrame:
    """Ids of documents whose latest change is a delete, from keys and times alone."""
    last = latest_per_key(mergeable(events), ["topic", "doc_id"], ["operation_type"])
    return last.where(F.col("operation_type") == "delete").select("doc_id").distinct()


def deleted_documents(records: DataFrame) -> DataFrame:
    """Documents whose latest change is a delete, with the last version
    before it.  ``records`` are distinct records decoded with the document
    as JSON text (``document_json``) and carry ``topic``.
    Columns: topic, doc_id, deleted_at, versions, last_document.
    """
    order = F.struct(*[F.col(c) for c in EVENT_ORDER])
    with_doc = F.col("document_json").isNotNull()
    agg = mergeable(records).groupBy("topic", "doc_id").agg(
        F.max_by(F.struct("operation_type", "event_time"), order).alias("_last"),
        F.count(F.when(with_doc, 1)).alias("versions"),
        F.max(F.when(with_doc, F.struct(order.alias("o"), F.col("document_json").alias("d")))).alias("_doc"),
    )
    return agg.where(F.col("_last.operation_type") == "delete").select(
        "topic",
        "doc_id",
        F.col("_last.event_time").alias("deleted_at"),
        "versions",
        F.col("_doc.d").alias("last_document"),
    )


def live_document_counts(events: DataFrame) -> DataFrame:
    """Per topic: documents seen, live after all changes, and deleted.
    ``events`` carry ``topic``.  Columns: topic, documents, live, deleted."""
    last = latest_per_key(mergeable(events), ["topic", "doc_id"], ["operation_type"])
    is_deleted = F.col("operation_type") == "delete"
    return last.groupBy("topic").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(~is_deleted | F.col("operation_type").isNull(), 1)).alias("live"),
        F.count(F.when(is_deleted, 1)).alias("deleted"),
    )


def dedup_redelivered_trades(records: DataFrame) -> DataFrame:
    """One row per event token: its first delivery and how many distinct
    broker records carried it.  ``records`` are distinct records.
    Columns: event_token, first_partition, first_offset, first_broker_ts,
    deliveries."""
    tokens = records.where(F.col("is_object") & F.col("event_token").isNotNull())
    order = F.struct("broker_ts", "kafka_partition", "kafka_offset")
    agg = tokens.groupBy("event_token").agg(
        F.min_by(order, order).alias("_first"), F.count(F.lit(1)).alias("deliveries")
    )
    return agg.select(
        "event_token",
        F.col("_first.kafka_partition").alias("first_partition"),
        F.col("_first.kafka_offset").alias("first_offset"),
        F.col("_first.broker_ts").alias("first_broker_ts"),
        "deliveries",
    )


# DuckDB SQL over the archived feed tables stating the same result; the tests compare the two.
def _mergeable(view: str) -> str:
    return f"(SELECT * FROM {view} WHERE is_object AND doc_id IS NOT NULL AND event_time IS NOT NULL)"


def _last_sql(view: str, cols: str) -> str:
    return f"""(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id
    ORDER BY event_time DESC, broker_ts DESC, kafka_partition DESC, kafka_offset DESC) AS _rn
  FROM {_mergeable(view)}) WHERE _rn = 1 AND (operation_type IS NULL OR operation_type <> 'delete'))"""


TRADE_CURRENT_STATE_SQL = f"""
SELECT doc_id, account_id, symbol, transaction_code, amount, price, total, event_time
FROM {_last_sql(_v.TRADES, '*')}"""

ACCOUNT_CURRENT_STATE_SQL = f"""
SELECT doc_id, account_id, "limit" AS account_limit, products, event_time
FROM {_last_sql(_v.ACCOUNTS, '*')}"""

CUSTOMER_CURRENT_STATE_SQL = f"""
SELECT doc_id, username, name, email, {_v.date_sql('birthdate')} AS birth_date,
  accounts AS account_ids, active, event_time
FROM {_last_sql(_v.CUSTOMERS, '*')}"""


def _history_sql(view: str) -> str:
    return f"""(SELECT *, lead(event_time) OVER (PARTITION BY doc_id
      ORDER BY event_time, broker_ts, kafka_partition, kafka_offset) AS next_time
  FROM (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_token
      ORDER BY broker_ts, kafka_partition, kafka_offset) AS _tk
    FROM {_mergeable(view)} WHERE event_token IS NOT NULL) WHERE _tk = 1))"""


ACCOUNT_HISTORY_SQL = f"""
SELECT doc_id, event_token, account_id, "limit" AS account_limit, products,
  event_time AS valid_from, next_time AS valid_to, next_time IS NULL AS is_current
FROM {_history_sql(_v.ACCOUNTS)} WHERE operation_type IS NULL OR operation_type <> 'delete'"""

CUSTOMER_HISTORY_SQL = f"""
SELECT doc_id, event_token, username, name, email, {_v.date_sql('birthdate')} AS birth_date,
  accounts AS account_ids, event_time AS valid_from, next_time AS valid_to, next_time IS NULL AS is_current
FROM {_history_sql(_v.CUSTOMERS)} WHERE operation_type IS NULL OR operation_type <> 'delete'"""


def _live_counts(view: str) -> str:
    return f"""SELECT topic, count(*) AS documents,
  count(*) FILTER (WHERE operation_type IS NULL OR operation_type <> 'delete') AS live,
  count(*) FILTER (WHERE operation_type = 'delete') AS deleted
FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id
    ORDER BY event_time DESC, broker_ts DESC, kafka_partition DESC, kafka_offset DESC) AS _rn
  FROM {_mergeable(view)}) WHERE _rn = 1)
GROUP BY topic"""


LIVE_DOCUMENT_COUNTS_SQL = "\nUNION ALL\n".join(
    _live_counts(v) for v in (_v.TRADES, _v.ACCOUNTS, _v.CUSTOMERS)
)

DEDUP_REDELIVERED_TRADES_SQL = f"""
SELECT event_token,
  arg_min(kafka_partition, (broker_ts, kafka_partition, kafka_offset)) AS first_partition,
  arg_min(kafka_offset, (broker_ts, kafka_partition, kafka_offset)) AS first_offset,
  min(broker_ts) AS first_broker_ts,
  count(*) AS deliveries
FROM {_v.TRADE_RECORDS} WHERE is_object AND event_token IS NOT NULL
GROUP BY event_token"""


def _deleted_sql(table: str, view: str) -> str:
    return f"""SELECT topic, doc_id, deleted_at, versions, last_document FROM (
  SELECT r.topic, r.doc_id,
    arg_max(r.operation_type, (r.event_time, r.broker_ts, r.kafka_partition, r.kafka_offset)) AS last_op,
    max(r.event_time) AS deleted_at,
    count(*) FILTER (WHERE r.doc IS NOT NULL) AS versions,
    arg_max(r.doc, (r.event_time, r.broker_ts, r.kafka_partition, r.kafka_offset)) FILTER (WHERE r.doc IS NOT NULL) AS last_document
  FROM (SELECT d.*, CASE WHEN json_type(f.value, '$.fullDocument') IN ('NULL') THEN NULL
          ELSE json_extract(f.value, '$.fullDocument')::VARCHAR END AS doc
        FROM {_mergeable(_v.distinct_records(view))} d
        JOIN (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, value
              FROM {table} WHERE json_valid(value)) f USING (kafka_partition, kafka_offset)) r
  GROUP BY r.topic, r.doc_id)
WHERE last_op = 'delete'"""


DELETED_DOCUMENTS_SQL = "\nUNION ALL\n".join(
    _deleted_sql(t, v)
    for t, v in (("trade_feed", _v.TRADES), ("account_feed", _v.ACCOUNTS), ("customer_feed", _v.CUSTOMERS))
)


def account_positions(trade_state: DataFrame) -> DataFrame:
    """Net share quantity per (account, symbol) over live trade documents:
    bought minus sold amounts; other codes are only counted.
    Columns: account_id, symbol, bought, sold, net_quantity, other_codes."""
    live = trade_state.where(is_valid_key("account_id") & F.col("symbol").isNotNull())
    code, amount = F.col("transaction_code"), F.col("amount").cast("bigint")
    agg = live.groupBy("account_id", "symbol").agg(
        F.coalesce(F.sum(F.when(code == "buy", amount)), F.lit(0)).cast("bigint").alias("bought"),
        F.coalesce(F.sum(F.when(code == "sell", amount)), F.lit(0)).cast("bigint").alias("sold"),
        F.count(F.when(code.isNull() | ~code.isin("buy", "sell"), 1)).alias("other_codes"),
    )
    return agg.select(
        "account_id", "symbol", "bought", "sold", (F.col("bought") - F.col("sold")).alias("net_quantity"), "other_codes"
    )


ACCOUNT_POSITIONS_SQL = f"""
SELECT account_id, symbol, bought, sold, bought - sold AS net_quantity, other_codes FROM (
  SELECT account_id, symbol,
    coalesce(sum(amount) FILTER (WHERE transaction_code = 'buy'), 0)::BIGINT AS bought,
    coalesce(sum(amount) FILTER (WHERE transaction_code = 'sell'), 0)::BIGINT AS sold,
    count(*) FILTER (WHERE transaction_code IS NULL OR transaction_code NOT IN ('buy', 'sell')) AS other_codes
  FROM ({TRADE_CURRENT_STATE_SQL}) WHERE {_v.valid_key('account_id')} AND symbol IS NOT NULL
  GROUP BY account_id, symbol)"""
