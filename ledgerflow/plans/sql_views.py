"""DuckDB SQL that decodes the archived feeds the same way the library does.

These fragments state, independently of Spark, what each decoded column
holds: a NULL or invalid record decodes to NULL fields, a field of the
wrong JSON type to NULL, a JSON number read as text keeps its digits, and
event time is clusterTime as epoch milliseconds cut to whole seconds.  The
per-query SQL built from them is used by the tests to check the
Spark plans row for row.
"""

from __future__ import annotations


def _str(path: str) -> str:
    t = f"json_type(j, '{path}')"
    return (
        f"(CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL "
        f"WHEN {t} = 'VARCHAR' THEN j->>'{path}' "
        f"ELSE json_extract(j, '{path}')::VARCHAR END)"
    )


def _double(path: str) -> str:
    return (
        f"(CASE WHEN json_type(j, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN json_extract(j, '{path}')::DOUBLE END)"
    )


def _int(path: str) -> str:
    return (
        f"(CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"AND json_extract(j, '{path}')::HUGEINT BETWEEN -2147483648 AND 2147483647 "
        f"THEN json_extract(j, '{path}')::INTEGER END)"
    )


def _long(path: str) -> str:
    return (
        f"(CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN json_extract(j, '{path}')::BIGINT END)"
    )


def _bool(path: str) -> str:
    return f"(CASE WHEN json_type(j, '{path}') = 'BOOLEAN' THEN json_extract(j, '{path}')::BOOLEAN END)"


def _str_array(path: str) -> str:
    return (
        f"(CASE WHEN json_type(j, '{path}') = 'ARRAY' "
        f"THEN json_extract_string(j, '{path}[*]') END)"
    )


def _long_array(path: str) -> str:
    return (
        f"(CASE WHEN json_type(j, '{path}') = 'ARRAY' "
        f"THEN json_extract(j, '{path}[*]')::BIGINT[] END)"
    )


# Epoch milliseconds of 0001-01-01 and of the last millisecond of 9999.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def event_time_sql(ms: str) -> str:
    """Epoch milliseconds cut to whole seconds, as a UTC TIMESTAMP."""
    return (
        f"(CASE WHEN {ms} BETWEEN {_MIN_MS} AND {_MAX_MS} "
        f"THEN epoch_ms({ms} - ((({ms}) % 1000) + 1000) % 1000) END)"
    )


def date_sql(ms: str) -> str:
    """UTC date of epoch milliseconds."""
    return (
        f"(CASE WHEN {ms} BETWEEN {_MIN_MS} AND {_MAX_MS} "
        f"THEN CAST(epoch_ms({ms} - ((({ms}) % 86400000) + 86400000) % 86400000) AS DATE) END)"
    )


_FIELD_SQL = {
    "string": _str,
    "double": _double,
    "int": _int,
    "long": _long,
    "boolean": _bool,
    "string_array": _str_array,
    "long_array": _long_array,
}

TRADE_DOC = {
    "account_id": "string",
    "date": "long",
    "amount": "long",
    "transaction_code": "string",
    "symbol": "string",
    "price": "double",
    "total": "double",
}
ACCOUNT_DOC = {"_id": "string", "account_id": "string", "limit": "int", "products": "string_array"}
CUSTOMER_DOC = {
    "_id": "string",
    "username": "string",
    "name": "string",
    "address": "string",
    "email": "string",
    "active": "boolean",
    "accounts": "long_array",
    "birthdate": "long",
    "tier_and_details": "string",
}


def decoded_view(table: str, doc: dict[str, str]) -> str:
    """SELECT decoding one feed table: broker columns, envelope, document."""
    fields = ",\n    ".join(
        f"{_FIELD_SQL[kind]('$.fullDocument.' + name)} AS {'document_id' if name == '_id' else name}"
        for name, kind in doc.items()
    )
    return f"""(SELECT topic, kafka_partition, kafka_offset, broker_ts, is_object,
    {_str('$.operationType')} AS operation_type,
    {_str('$._id._data')} AS event_token,
    nullif(regexp_extract({_str('$.documentKey._id')}, '[0-9a-fA-F]{{24}}'), '') AS doc_id,
    {_str('$.documentKey._id')} AS document_key,
    {_str('$.clusterTime')} AS cluster_time,
    {event_time_sql("TRY_CAST(" + _str('$.clusterTime') + " AS BIGINT)")} AS event_time,
    (j IS NOT NULL AND coalesce(json_type(j, '$.fullDocument') = 'OBJECT', false)) AS has_document,
    {fields}
  FROM (SELECT topic, kafka_partition, kafka_offset, timezone('UTC', broker_ts) AS broker_ts, value,
          CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j,
          j IS NOT NULL AS is_object
        FROM {table}))"""


TRADES = decoded_view("trade_feed", TRADE_DOC)
ACCOUNTS = decoded_view("account_feed", ACCOUNT_DOC)
CUSTOMERS = decoded_view("customer_feed", CUSTOMER_DOC)


def distinct_records(view: str) -> str:
    """One row per (topic, partition, offset) of a decoded view."""
    return f"(SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM {view})"


TRADE_RECORDS = distinct_records(TRADES)
ACCOUNT_RECORDS = distinct_records(ACCOUNTS)
CUSTOMER_RECORDS = distinct_records(CUSTOMERS)


# The clock, as a UTC timestamp.
CLOCK = "timezone('UTC', now())"


def replay_clock(table: str) -> str:
    """Scalar subquery: midpoint of the feed's broker-arrival span (seconds)."""
    return (
        "(SELECT make_timestamp(((floor(epoch(min(broker_ts)))::BIGINT "
        f"+ floor(epoch(max(broker_ts)))::BIGINT) // 2) * 1000000) FROM {table})"
    )


def valid_key(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> 'null')"


def signed_total(code: str = "transaction_code", total: str = "total") -> str:
    return f"(CASE WHEN {code} = 'buy' THEN -{total} ELSE {total} END)"


def in_window_containing(ts: str, now: str, seconds: int = 300) -> str:
    s = f"epoch({now})::BIGINT"
    start = f"({s} - ((({s}) % {seconds}) + {seconds}) % {seconds})"
    t = f"epoch({ts})::BIGINT"
    return f"({t} >= {start} AND {t} < {start} + {seconds})"


def window_start(ts: str, seconds: int = 300) -> str:
    t = f"epoch({ts})::BIGINT"
    return f"make_timestamp(({t} - (({t} % {seconds}) + {seconds}) % {seconds}) * 1000000)"
