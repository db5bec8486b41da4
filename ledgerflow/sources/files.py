"""File sources and sinks: JSON-lines feeds and multi-line JSON documents.

A JSON-lines feed holds one raw message per line, the same text a broker
record carries, so archived feeds can be replayed as batch or as a file
stream.  A result document is one pretty-printed JSON array of row
objects per file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.schemas import STATS_SCHEMA

VALUE_SCHEMA = StructType([StructField("value", StringType())])

# Result documents are for people too: indented, with every field of every row.
DOCUMENT_OPTIONS = {"pretty": "true", "ignoreNullFields": "false"}


def write_json_lines(messages: DataFrame, path: str, files: int | None = None) -> None:
    """Write the ``value`` column, one message per line, into ``path``.

    NULL values (tombstones) have no line form and are left out.  ``files``
    spreads the messages over that many files by hashing their text.
    """
    lines = messages.select("value").where(F.col("value").isNotNull())
    if files:
        lines = lines.repartition(files, "value")
    lines.write.text(path)


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a JSON-lines feed: one row per line, column ``value``."""
    return spark.read.text(path)


def stream_json_lines(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Streaming read of a JSON-lines feed folder: each new file is read
    once, ``files_per_trigger`` files per micro-batch."""
    return spark.readStream.format("text").option("maxFilesPerTrigger", files_per_trigger).load(path)


def stream_stats_feed(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Typed baseline rows from a statistics feed folder, as a file stream."""
    reader = spark.readStream.schema(STATS_SCHEMA).option("mode", "PERMISSIVE")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.json(path)


def write_json_documents(df: DataFrame, path: str) -> None:
    """Save rows as pretty-printed JSON arrays spread over many lines.

    Each partition writes its own array document into its own file, so the
    rendering stays distributed; reading the folder back with
    :func:`read_json_documents` yields every element of every document.
    Spark renders the rows; only commas and brackets are added here.
    """

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # It is defined here so it travels to the Python workers by value.
        opening = "["
        for batch in batches:
            if batch.num_rows:
                before = pa.array([opening, *[","] * (batch.num_rows - 1)])
                yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(before, batch.column(0).cast(pa.string()), "\n")], names=["value"])
                opening = ","
        if opening == ",":
            yield pa.RecordBatch.from_arrays([pa.array(["]"])], names=["value"])

    rows = df.select(F.to_json(F.struct(*df.columns), DOCUMENT_OPTIONS).alias("value"))
    rows.mapInArrow(frame, VALUE_SCHEMA).write.text(path)


def read_json_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed rows from multi-line JSON documents (arrays of row objects)."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)
