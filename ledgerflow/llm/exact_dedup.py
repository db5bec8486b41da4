"""Exact de-duplication with counting quotient filters.

Each text has a 64-bit fingerprint: its high bits are the quotient, the low
ones the remainder.  Every partition builds a counting quotient filter, one
sorted list of remainders with counts for each quotient.  The lists of a
quotient merge without loss, whatever the number of partitions.
Fingerprints counted more than once are only suspects: their texts are then
told apart by SHA-256.  Only ids and digests are shuffled for that, never
texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import add_columns, numbered, pick, written

REMAINDER_BITS = 48


def normalized(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased and all else as it is; null counts as empty."""
    return (text or "").encode().lower()


def counted(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted values and the sums of their counts."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    return values[first], np.add.reduceat(counts, first) if len(values) else counts


def as_filter(prints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Rows (quotient, remainders, counts) of sorted distinct fingerprints."""
    quotients = (prints >> np.uint64(REMAINDER_BITS)).astype(np.int32)
    starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]])
    offsets = pa.array(np.r_[starts, len(prints)].astype(np.int32))
    remainders = (prints & np.uint64((1 << REMAINDER_BITS) - 1)).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(quotients[starts]), pa.ListArray.from_arrays(offsets, pa.array(remainders)),
         pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))], names=["quotient", "remainders", "counts"])


FILTER = "quotient int, remainders array<bigint>, counts array<bigint>"


def build_filters(prints: DataFrame) -> DataFrame:
    """Counting quotient filters of a table with one column of fingerprints, one filter per partition and batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            if len(values):
                yield as_filter(*counted(values, np.ones(len(values), np.int64)))

    return prints.mapInArrow(run, FILTER)


def merge_filters(filters: DataFrame) -> DataFrame:
    """One filter from many: the lists of each quotient merged by remainder, their counts added."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            quotients = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()).astype(np.uint64)
            new = quotients << np.uint64(REMAINDER_BITS) | batch.column(1).flatten().to_numpy().astype(np.uint64)
            values, counts = counted(np.r_[values, new], np.r_[counts, batch.column(2).flatten().to_numpy()])
            last = values >> np.uint64(REMAINDER_BITS) == values[-1] >> np.uint64(REMAINDER_BITS) if len(values) else values
            done = ~last.astype(bool)  # the last quotient may go on in the next batch
            if done.any():
                yield as_filter(values[done], counts[done])
                values, counts = values[~done], counts[~done]
        if len(values):
            yield as_filter(values, counts)

    return filters.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(run, FILTER)


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """Fingerprints that a table has more than once, as column ``repeated``."""
    merged = merge_filters(build_filters(prints)).select(
        "quotient", F.inline(F.arrays_zip("remainders", "counts"))).where("counts > 1")
    return merged.select(F.shiftleft(F.col("quotient").cast("long"), REMAINDER_BITS)
                         .bitwiseOR(F.col("remainders")).alias("repeated"))


def with_digests(df: DataFrame, text: str) -> DataFrame:
    """All rows and columns, with ``print`` and ``digest`` (SHA-256) of the normalised text."""
    def digests(texts: list) -> list[list]:
        plain = [normalized(t) for t in texts]
        return [np.array([xxhash.xxh3_64_intdigest(t) for t in plain], np.uint64).view(np.int64),
                [hashlib.sha256(t).hexdigest() for t in plain]]

    return add_columns(df, text, digests, "print long,digest string")


def groups_of_copies(prints: DataFrame) -> DataFrame:
    """Texts that a table of ``id``, ``row``, ``print`` and ``digest`` has more than once.

    Per text: ``of`` (its digest), ``best`` (the largest id, one row of it and
    how many rows have it) and ``group_size``.  Whole texts aren't needed, so
    long and frequent ones cost no more than others.
    """
    repeated = written(repeated_fingerprints(prints.select("print")), "repeated-prints")
    suspects = prints.join(repeated, F.col("print") == F.col("repeated"), "left_semi")
    ids = suspects.groupBy("digest", "id").agg(F.max("row").alias("row"), F.count("*").alias("rows"))
    groups = ids.groupBy(F.col("digest").alias("of")).agg(F.max(F.struct("id", "row", "rows")).alias("best"), F.sum("rows").alias("group_size"))
    return written(groups.where("group_size > 1"), "groups-of-copies")


def numbered_prints(df: DataFrame) -> DataFrame:
    """Write the columns ``id``, ``print`` and ``digest`` with a number for each row (``row``)."""
    return written(df.select("id", "print", "digest").withColumn("row", F.monotonically_increasing_id()), "text-prints")


def mark_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of equal texts: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are the same after lower-casing A-Z; null
    counts as empty.  The row with the largest key stays (null is the
    smallest); of rows repeated with the same key exactly one stays.  One
    row per input row; further columns are ignored.
    """
    prints = numbered_prints(with_digests(pick(df, id=key, text=text), "text"))
    found, single = prints.join(groups_of_copies(prints), F.col("digest") == F.col("of"), "left"), F.col("of").isNull()
    return found.select(
        F.col("id").alias(key), F.when(single, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == F.col("best.row"))).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` that stay, with all its columns."""
    names = [f"c{i}" for i in range(len(df.columns))]
    rows, id_ = with_digests(numbered(df), f"c{df.columns.index(text)}"), F.col(f"c{df.columns.index(key)}")
    groups = groups_of_copies(numbered_prints(rows.withColumn("id", id_)))
    # Groups grow with the table and rows are long: each task looks up its share, so that rows aren't sorted.
    best = rows.join(groups.hint("shuffle_hash"), F.col("digest") == F.col("of"), "left").where(F.col("of").isNull() | id_.eqNullSafe(F.col("best.id")))
    if groups.where("best.rows > 1").isEmpty():
        return best.select(names).toDF(*df.columns)
    repeated = F.coalesce(F.col("best.rows") > 1, F.lit(False))
    return best.where(~repeated).select(names).unionByName(
        best.where(repeated).dropDuplicates(["digest"]).select(names)).toDF(*df.columns)
