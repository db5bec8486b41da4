"""Connected components of a bipartite node-item graph (customers linked
through the accounts they list).

Each round is two distributed steps:

1. *hook*: every item takes the smallest label of its nodes and every node
   the smallest label of its items;
2. *shortcut*: every node takes the label of the node its label names
   (pointer jumping), so long chains collapse in a logarithmic number of
   rounds instead of one round per link.

Labels are node ids and only ever decrease, so the loop ends when no label
changes.  Each round's labels are checkpointed to the shared checkpoint
folder, which keeps the lineage short; one scalar per round reaches the
driver.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root


def connected_components(
    nodes: DataFrame, edges: DataFrame, node: str, item: str, max_rounds: int | None = None
) -> DataFrame:
    """``node`` and ``group_id`` (the smallest node id of its component).

    ``edges`` holds (node, item) pairs; nodes without edges are groups of
    one.  The labels settle by themselves; with ``max_rounds`` the job raises
    when it needs more rounds, rather than return a partial grouping.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    edges = edges.select(node, item).distinct().checkpoint()
    labels = nodes.select(node).distinct().select(node, F.col(node).alias("group_id")).checkpoint()
    for _ in itertools.count() if max_rounds is None else range(max_rounds):
        item_label = edges.join(labels, node).groupBy(item).agg(F.min("group_id").alias("_item_label"))
        proposed = edges.join(item_label, item).groupBy(node).agg(F.min("_item_label").alias("_prop"))
        hooked = labels.join(proposed, node, "left").select(
            node, F.least("group_id", F.coalesce("_prop", "group_id")).alias("group_id")
        )
        parent = hooked.select(F.col(node).alias("_parent"), F.col("group_id").alias("_parent_label"))
        shortcut = hooked.join(parent, hooked["group_id"] == parent["_parent"], "left").select(
            node, F.least("group_id", F.coalesce("_parent_label", "group_id")).alias("group_id")
        )
        updated = shortcut.join(labels.withColumnRenamed("group_id", "_old"), node).select(
            node, "group_id", (F.col("group_id") < F.col("_old")).alias("_changed")
        ).checkpoint()
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels
    raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
