"""Decode raw change-feed records into typed, flat DataFrames.

One ``from_json`` call parses each record exactly once and also tells
whether its text is valid: the text is read as the only element of an array,
so anything behind the closing brace breaks the array or adds to it.  The
parse sits inside a generator (``inline``), which Catalyst does not push
filters through; a plain projection would let a later filter on a decoded
field re-parse the JSON text once per predicate.

A record "decodes" when its value is one complete JSON object and nothing
else.  NULL values (tombstones), truncated or otherwise invalid JSON, and
text after the closing brace give NULL for every decoded field, while a
field of the wrong JSON type is NULL on its own.  Text fields take strings
and numbers, the latter with their digits; booleans, objects and arrays are
of the wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerflow.functions.columns import doc_id_from_key, event_time_from_millis
from ledgerflow.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    STATS_SCHEMA,
    TRADES,
    Collection,
    envelope_schema,
)

# Broker metadata carried through a decode when the input has it.
RECORD_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "broker_ts")

# Document field ``_id`` is renamed so it cannot be mistaken for the envelope's.
DOCUMENT_ID = "document_id"


# Document fields that hold a nested object; they are kept whole as JSON text.
_NESTED_TEXT = {"tier_and_details"}

# Strict JSON: no single quotes, no NaN or Infinity.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _text(read: Column, path: str) -> Column:
    """Text of a JSON string, digits of a JSON number, NULL for any other type.

    The parser gives booleans, arrays and objects as text too, and large
    decimals with an exponent, so what looks like one is looked up in the
    record.  Ids are texts that look like an object, but have a space that
    the parser never writes.
    """
    nested = (read.startswith("{") & ~read.startswith('{"$oid": ')) | read.startswith("[")
    doubtful = nested | read.isin("true", "false") | (read.contains("E") & read.rlike("^-?[0-9.]+E-?[0-9]+$"))
    sent = F.try_variant_get(F.try_parse_json("_value"), path, "variant")
    scalar = ~F.substring(F.schema_of_variant(sent), 1, 3).isin("OBJ", "ARR", "BOO")
    return F.when(doubtful, F.when(scalar, F.try_variant_get(sent, "$", "string"))).otherwise(read)


def _doc_column(name: str) -> str:
    return DOCUMENT_ID if name == "_id" else name


def decode_feed(
    raw: DataFrame,
    collection: Collection,
    fields: list[str] | None = None,
    keep: tuple[str, ...] = RECORD_COLUMNS,
    keep_value: bool = False,
    document_as_text: bool = False,
) -> DataFrame:
    """Typed change events of one collection, one row per input row.

    Output columns: the broker columns of ``keep`` that ``raw`` has, then
    ``is_object`` (the value is a JSON object), ``operation_type``,
    ``event_token`` (envelope ``_id._data``), ``doc_id`` (24-hex id from
    ``documentKey``), ``document_key`` (documentKey ``_id`` as sent),
    ``cluster_time`` (clusterTime as text),
    ``event_time`` (clusterTime as epoch ms cut to whole seconds),
    ``has_document`` and the document fields (``_id`` as ``document_id``),
    pruned to ``fields`` when given.  With ``document_as_text`` the
    document is kept whole as JSON text in ``document_json`` instead.
    """
    present = [c for c in keep if c in raw.columns]
    if keep_value:
        present.append("value")
    schema = envelope_schema(collection, fields)
    document = StringType() if document_as_text else schema["fullDocument"].dataType
    doc_fields = [] if document_as_text else document.fields
    schema = StructType([StructField(f.name, document if f.name == "fullDocument" else f.dataType) for f in schema.fields])
    parsed = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), ArrayType(schema), _STRICT)
    closed = F.rtrim("value", F.lit(" \t\r\n")).endswith("}")
    exploded = raw.select(*present, F.col("value").alias("_value"), F.inline(F.array(F.struct(parsed.alias("_parsed"), closed.alias("_closed")))))
    event, doc = F.get("_parsed", F.lit(0)), F.col("_event.fullDocument")

    def ok(c: Column) -> Column:
        return F.when(F.col("is_object"), c)

    def field(kind: StructField) -> Column:
        is_text = isinstance(kind.dataType, StringType) and kind.name not in _NESTED_TEXT
        return _text(doc[kind.name], f"$.fullDocument.{kind.name}") if is_text else doc[kind.name]

    alone = (F.size("_parsed") == 1) & event.isNotNull() & F.col("_closed")
    staged = exploded.select(
        *present, "_value", F.coalesce(alone, F.lit(False)).alias("is_object"), event.alias("_event"),
        _text(event["documentKey"]["_id"], "$.documentKey._id").alias("_key"), _text(event["clusterTime"], "$.clusterTime").alias("_time"))
    return staged.select(
        *present,
        "is_object",
        ok(_text(F.col("_event.operationType"), "$.operationType")).alias("operation_type"),
        ok(_text(F.col("_event._id._data"), "$._id._data")).alias("event_token"),
        ok(doc_id_from_key(F.col("_key"))).alias("doc_id"),
        ok(F.col("_key")).alias("document_key"),
        ok(F.col("_time")).alias("cluster_time"),
        ok(event_time_from_millis(F.col("_time"))).alias("event_time"),
        (F.col("is_object") & doc.isNotNull()).alias("has_document"),
        *[ok(field(f)).alias(_doc_column(f.name)) for f in doc_fields],
        *([ok(doc).alias("document_json")] if document_as_text else []),
    )


def decode_trades(raw: DataFrame, fields: list[str] | None = None, **kw) -> DataFrame:
    """Decoded transaction change events (see :func:`decode_feed`)."""
    return decode_feed(raw, TRADES, fields, **kw)


def decode_accounts(raw: DataFrame, fields: list[str] | None = None, **kw) -> DataFrame:
    """Decoded account change events (see :func:`decode_feed`)."""
    return decode_feed(raw, ACCOUNTS, fields, **kw)


def decode_customers(raw: DataFrame, fields: list[str] | None = None, **kw) -> DataFrame:
    """Decoded customer change events (see :func:`decode_feed`)."""
    return decode_feed(raw, CUSTOMERS, fields, **kw)


def decode_stats_feed(raw: DataFrame) -> DataFrame:
    """Typed baseline rows from flat statistics-feed JSON (``value`` column).

    A malformed line gives a row of NULL fields, never an error.
    """
    parsed = F.from_json(F.col("value"), STATS_SCHEMA, {"mode": "PERMISSIVE"})
    return raw.select(F.inline(F.array(parsed)))
