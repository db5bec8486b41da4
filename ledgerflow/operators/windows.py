"""Epoch-aligned tumbling event-time windows, [start, start + length)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_window_containing(ts: str | Column, now, seconds: int) -> Column:
    """True for times in the window that contains ``now``: start <= now < end.
    Without ``now`` it is the window of the clock."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    now_s = F.unix_seconds(F.current_timestamp() if now is None else F.lit(now).cast("timestamp"))
    start = now_s - F.pmod(now_s, F.lit(seconds))
    t = F.unix_seconds(ts)
    return (t >= start) & (t < start + F.lit(seconds))


def tumbling_counts(
    df: DataFrame, ts: str, key: str, seconds: int = 300, name: str = "count"
) -> DataFrame:
    """Rows per (window, key) for every window that has rows."""
    w = F.window(ts, f"{seconds} seconds")
    counted = df.groupBy(w.alias("w"), F.col(key)).agg(F.count(F.lit(1)).alias(name))
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, name
    )
