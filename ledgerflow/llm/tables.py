"""Column selection and written intermediates shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.session import checkpoint_root


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One Parquet table of a tables folder."""
    return spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet"))


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Select input columns by exact name under new names (``new="old"``).

    Names are matched by position, so further columns may repeat a name,
    differ from it only in case or hold dots.  Of columns with exactly the
    same name the first one counts.
    """
    plain = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return plain.select(*(F.col(f"c{df.columns.index(old)}").alias(new) for new, old in columns.items()))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate once to the shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor repeats only its own
    tasks, and joins are planned from the measured size.  The files stay
    until the checkpoint folder is cleaned.
    """
    path = os.path.join(checkpoint_root(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, rows: Callable[[list[list]], Iterable[list]], schema: str,
             batch_rows: int = 512) -> DataFrame:
    """Apply ``rows`` to column lists of at most ``batch_rows`` rows.

    ``rows`` takes one Python list per input column and yields lists of
    output columns; small slices keep a worker's memory low on long texts.
    """
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        for batch in batches:
            for start in range(0, batch.num_rows, batch_rows):
                part = batch.slice(start, batch_rows)
                for out in rows([column.to_pylist() for column in part.columns]):
                    types = types or arrow_types(schema)
                    yield pa.RecordBatch.from_arrays(
                        [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(out, types)], names=names)

    return df.mapInArrow(run, schema)


ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()),
    "array<binary>": pa.list_(pa.binary()), "array<string>": pa.list_(pa.string()),
}


def arrow_types(schema: str) -> list[pa.DataType]:
    """Arrow types of a schema string such as ``"doc_id long, text string"``."""
    return [ARROW_TYPES[part.split()[1]] for part in schema.split(",")]


def numbered(df: DataFrame) -> DataFrame:
    """The same rows with columns named ``c0``, ``c1`` and so on, so that added columns can't clash."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def rows_with_keys(df: DataFrame, key: str, kept: DataFrame) -> DataFrame:
    """The rows of ``df`` whose key stands in the only column of ``kept`` (null included), with all their columns.

    The keys grow with the table, so they are shuffled at every size instead of sent to all tasks.  Each task looks up
    its share of them, so that long rows aren't sorted.
    """
    rows, kept = numbered(df), kept.toDF("kept_key").distinct()
    return rows.join(kept.hint("shuffle_hash"), F.col(f"c{df.columns.index(key)}").eqNullSafe(F.col("kept_key")), "left_semi").toDF(*df.columns)


def add_columns(df: DataFrame, source: str, values: Callable[[list], Iterable[list]], schema: str,
                batch_rows: int = 512) -> DataFrame:
    """Append columns computed from one column; all others pass through untouched.

    ``values`` takes a list of values of ``source`` and returns one list per
    new column.  The new names must not be in ``df``.
    """
    out = StructType([*df.schema.fields, *StructType.fromDDL(schema).fields])
    names, types, at = out.names, arrow_types(schema), df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_rows):
                part = batch.slice(start, batch_rows)
                new = [pa.array(v, t) for v, t in zip(values(part.column(at).to_pylist()), types)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=names)

    return df.mapInArrow(run, out)
