"""Removal of lines that repeat across documents, with two Bloom filters.

The first filter holds the hashes of lines seen once, the second those seen
again.  Each partition of the documents sends the bits that its lines set,
and the owner of a range of bits fills both filters for it: a bit that is
already in the first filter enters the second.  The second filter has a
fixed size and goes to all tasks.  Only lines that it suspects are shuffled,
as 128-bit digests, for the exact count and the choice of the document that
keeps the line.  A crowded filter costs more shuffle, never a result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import add_columns, numbered, pick, written

# Bits of a filter (16 MB), of one range of it, and the hashes of a line.
FILTER_BITS, RANGE_BITS, HASHES = 1 << 27, 1 << 21, 2

SPACE = " \t\n\x0b\x0c\r"
CAPITALS = re.compile("[A-Z]+")


def line_key(line: str) -> str:
    """A line without white space at its ends, A-Z lower-cased."""
    line = line.strip(SPACE)
    return line.lower() if line.isascii() else CAPITALS.sub(lambda m: m[0].lower(), line)


def line_digests(text: str | None, least_chars: int) -> list[bytes | None]:
    """128-bit digest of each line's key; None for short ones."""
    keys = map(line_key, (text or "").split("\n"))
    return [xxhash.xxh3_128_digest(key.encode()) if len(key) >= least_chars else None for key in keys]


def filter_bits(digests: set[bytes]) -> np.ndarray:
    """Bits of digests, one column per hash; all hashes of a digest lie in the same range."""
    words = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    start = words[:, :1] % np.uint64(FILTER_BITS // RANGE_BITS) * np.uint64(RANGE_BITS)
    steps = np.arange(HASHES, dtype=np.uint64) * np.uint64(21)
    return start + ((words[:, 1:] >> steps) % np.uint64(RANGE_BITS))


def suspected_lines(texts: DataFrame, least_chars: int) -> np.ndarray:
    """The filter of lines seen again, over a table with one column of texts."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            once = np.concatenate([np.zeros(0, np.uint64), *(
                np.unique(filter_bits(found)) for text in batch.column(0).to_pylist()
                if (found := set(line_digests(text, least_chars)) - {None}))])
            bits, times = np.unique(once, return_counts=True)
            ranges = (bits // np.uint64(RANGE_BITS)).astype(np.int32)
            for at in np.unique(ranges):
                here = ranges == at
                offsets = (bits[here] % np.uint64(RANGE_BITS)).astype(np.uint32)
                yield pa.RecordBatch.from_pydict({"range": pa.array([at], pa.int32()), "once": [offsets.tobytes()],
                                                  "again": [offsets[times[here] > 1].tobytes()]})

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, once, again in zip(*(column.to_pylist() for column in batch.columns)):
                seen = filters.setdefault(at, np.zeros((2, RANGE_BITS), bool))
                once = np.frombuffer(once, np.uint32)
                seen[1, once[seen[0, once]]] = True
                seen[1, np.frombuffer(again, np.uint32)] = True
                seen[0, once] = True
        for at, seen in filters.items():
            yield pa.RecordBatch.from_pydict({"range": pa.array([at], pa.int32()), "bits": [np.packbits(seen[1]).tobytes()]})

    sent = texts.mapInArrow(send, "range int, once binary, again binary")
    filled = sent.repartition("range").mapInArrow(fill, "range int, bits binary")
    again = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in filled.toLocalIterator():  # together as large as the filter, whatever the number of documents
        start = row["range"] * RANGE_BITS // 8
        again[start:start + RANGE_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return again


def drop_repeated_lines(df: DataFrame, least_chars: int = 20, least_documents: int = 3,
                        key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the lines that other documents have too.

    A line counts by its key: stripped of white space, A-Z lower-cased.
    Keys of at least ``least_chars`` code points that stand in at least
    ``least_documents`` documents lose all their lines except in the
    document with the largest ``key``.  Returns ``key``, ``text`` (the lines
    that stay), ``n_lines`` (before) and ``n_dropped``.  Null or empty text is
    one empty line.  Rows with the same key are one document: each keeps or
    loses the lines that the document does.  Rows without a key share one.
    """
    context = df.sparkSession.sparkContext
    rows = pick(df, key=key, text=text)
    again = context.broadcast(suspected_lines(rows.select("text"), least_chars))

    def suspects(texts: list) -> list[list]:
        filled, found = again.value, []
        for text in texts:
            digests = list(set(line_digests(text, least_chars)) - {None})
            bits = filter_bits(digests) if digests else np.zeros((0, HASHES), np.uint64)
            hit = (filled[(bits >> np.uint64(3)).astype(np.int64)] >> (7 - (bits & np.uint64(7))).astype(np.uint8) & 1).all(axis=1)
            found.append([digest for digest, yes in zip(digests, hit) if yes])
        return [found]

    lines = written(add_columns(rows, "text", suspects, "lines array<binary>")
                    .select("key", F.explode("lines").alias("line")), "suspected-lines")
    # One row per document and line, so the count is one of documents; a line in many documents adds up before the shuffle.
    repeated = (lines.distinct().groupBy("line").agg(F.count("*").alias("documents"), F.max("key").alias("keeper"))
                .where(F.col("documents") >= least_documents).select(F.col("line").alias("repeated"), "keeper"))
    losses = (lines.join(repeated, (F.col("line") == F.col("repeated")) & ~F.col("key").eqNullSafe(F.col("keeper")))
              .groupBy(F.col("key").alias("loser")).agg(F.collect_set("line").alias("losses")))
    joined = numbered(rows.join(losses, F.col("key").eqNullSafe(F.col("loser")), "left").select("key", "text", "losses"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, dropped = [], [], []
            for value, losses in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                lines = (value or "").split("\n")
                if losses:
                    gone = set(losses)
                    stay = [line for line, d in zip(lines, line_digests(value, least_chars)) if d not in gone]
                else:
                    stay = lines
                kept.append("\n".join(stay))
                counts.append(len(lines))
                dropped.append(len(lines) - len(stay))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(counts, pa.int64()),
                                              pa.array(dropped, pa.int64())], names=["key", "text", "n_lines", "n_dropped"])

    kind = rows.schema["key"].dataType.simpleString()
    return (joined.mapInArrow(keep, f"key {kind}, text string, n_lines long, n_dropped long")
            .withColumnsRenamed({"key": key, "text": text}))
