"""Archived feed tables: Parquet copies of the broker topics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import Collection


def table_path(tables_dir: str, table: str) -> str:
    """Path of one archived table inside a tables folder."""
    return os.path.join(tables_dir, f"{table}.parquet")


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, table))


def read_feed(spark: SparkSession, tables_dir: str, collection: Collection) -> DataFrame:
    """The raw archived feed of one collection (one row per broker record)."""
    return read_table(spark, tables_dir, collection.table)
