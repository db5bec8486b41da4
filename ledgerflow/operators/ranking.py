"""Top-k ranking.

Ties are broken by the key, ascending with NULL last, and ranks come from
``row_number`` so they are dependable.  A global top-k sorts and limits
first (``TakeOrderedAndProject`` keeps k rows per task), then numbers only
those k rows.  A per-group top-k ranks within each group; Spark applies
the rank limit before the shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(value: str, key: str):
    return [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, value: str, key: str, k: int = 3, index: str = "index") -> DataFrame:
    """The k rows with the largest ``value`` numbered 1..k."""
    top = df.orderBy(*_order(value, key)).limit(k)
    return top.withColumn(
        index, F.row_number().over(Window.orderBy(*_order(value, key))).cast("int")
    )


def top_k_per_group(
    df: DataFrame, group: list[str], value: str, key: str, k: int = 3, index: str = "index"
) -> DataFrame:
    """Within each group, the k rows with the largest ``value`` numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*_order(value, key))
    ranked = df.withColumn(index, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(index) <= k)
