"""SQL text over batch or streaming DataFrames.

Named DataFrame arguments are referenced in the text as ``{name}``; Spark
binds them as relations, so no global temporary view is registered and the
same text runs over a stream or a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_feed(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Run ``text`` with each ``{name}`` bound to the DataFrame ``frames[name]``."""
    return spark.sql(text, **frames)
