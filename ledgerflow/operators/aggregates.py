"""Grouped aggregates.  All are built-in aggregate functions, so Spark
combines partial aggregates on the map side before the shuffle, which also
absorbs hot keys such as one account holding a large share of all trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouped_count(df: DataFrame, key: str | Column, name: str = "count") -> DataFrame:
    """Rows per key value; NULL is a group of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def global_count(df: DataFrame, name: str = "COUNT") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def moments(
    df: DataFrame,
    key: str,
    value: str = "total",
    time: str = "event_time",
) -> DataFrame:
    """Per key: count, mean and sample deviation of non-NULL values, latest time.

    The deviation is NULL for fewer than two values; the latest time covers
    every row of the group, including those with a NULL value.
    """
    return df.groupBy(key).agg(
        F.count(value).alias("transactions_count"),
        F.avg(value).alias("mean_total"),
        F.stddev_samp(value).alias("stddev_total"),
        F.max(time).alias("last_updated"),
    )
