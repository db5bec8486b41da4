"""Streaming sources of raw change events.

Live feeds come from Kafka (:mod:`ledgerflow.sources.kafka`); archived
feeds are replayed from Parquet or JSON-lines files with the file source,
a bounded number of files per micro-batch.  Both give the same raw columns.
"""

from __future__ import annotations

import contextlib
import math
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import RAW_FEED_SCHEMA, Collection

# Records in one file of a sliced replay; a file is read and decoded by one task.
ROWS_PER_FILE = 20_000


@contextlib.contextmanager
def state_in_one_wave(spark: SparkSession) -> Iterator[None]:
    """Streams first started inside keep their state in at most as many partitions as the cluster has cores.

    Every micro-batch opens, commits and writes out all partitions, empty or
    not, and a stream can't merge small ones, so more of them only add files.
    A restarted stream keeps the number that its checkpoint names.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def archived_feed_glob(tables_dir: str, collection: Collection) -> str:
    """Glob matching the archived Parquet file(s) of one feed in a tables folder."""
    return os.path.join(tables_dir, f"{collection.table}*.parquet")


def parquet_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw broker records from Parquet files (a folder or a glob), read as a
    stream: every file once, in arrival order of the files."""
    reader = spark.readStream.schema(RAW_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def archived_feed_stream(spark: SparkSession, tables_dir: str, collection: Collection,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay of one archived feed table as a stream, from its first record."""
    return parquet_feed_stream(spark, archived_feed_glob(tables_dir, collection), max_files_per_trigger)


def stage_time_slices(raw: DataFrame, folder: str, slice_seconds: int = 3600,
                      rows_per_file: int = ROWS_PER_FILE, time_column: str = "broker_ts") -> list[str]:
    """Copy an archived feed into arrival-time slices for an ordered replay.

    ``folder`` must be new; nothing in it is replaced.

    The file source takes files oldest first, so slices are written one
    after another, each into its own folder.  All slices have the same
    number of files, enough for the largest one, so that tasks share the
    work and :func:`sliced_feed_stream` can take one slice per micro-batch.
    Only the row count of each slice reaches the driver.  Returns the slice
    folders in order.
    """
    sliced = raw.withColumn("_slice", F.floor(F.unix_seconds(time_column) / F.lit(slice_seconds)))
    staged = os.path.join(folder, "_staged")
    sliced.write.partitionBy("_slice").parquet(staged)
    spark = raw.sparkSession
    rows = {r["_slice"]: r["count"] for r in spark.read.parquet(staged).groupBy("_slice").count().collect()}
    files = math.ceil(max(rows.values(), default=1) / rows_per_file)
    out = []
    for n in sorted(rows):
        part = spark.read.parquet(os.path.join(staged, f"_slice={n}"))
        target = os.path.join(folder, "slices", f"{n:012d}")
        part.repartition(files).write.parquet(target)
        for _ in range(files - data_files(spark, target)):  # partitions without rows leave no file
            spark.createDataFrame([], part.schema).write.mode("append").parquet(target)
        out.append(target)
    return out


def data_files(spark: SparkSession, folder: str) -> int:
    """Number of Parquet files in a folder."""
    return len(spark.read.parquet(folder).inputFiles())


def sliced_feed_stream(spark: SparkSession, slices: list[str]) -> DataFrame:
    """Replay of a feed staged by :func:`stage_time_slices`, one slice per micro-batch."""
    return parquet_feed_stream(spark, os.path.join(os.path.dirname(slices[0]), "*", "*.parquet"), data_files(spark, slices[0]))


def sliced_feed_glob(folder: str) -> str:
    """Glob of the data files of a sliced replay folder."""
    return os.path.join(folder, "slices", "*", "*.parquet")
