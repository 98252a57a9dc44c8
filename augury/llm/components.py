"""Connected components of a large graph, by labels that shrink to the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augury.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a long, b long) with the smallest node it is connected to: (node, root).

    Each round takes the smallest label among a node's neighbours, then that
    label's own label, so paths shorten fast.  Every round is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    labels = labels.select("node", F.least("node", "low").alias("root")).checkpoint()
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
            .join(labels, "node")
            .select("node", F.col("root").alias("old"), F.least("root", "near").alias("near"))
        )
        jump = labels.select(F.col("node").alias("near"), F.col("root").alias("far"))
        moved = near.join(jump, "near").select("node", "old", F.least("near", "far").alias("root")).checkpoint()
        labels = moved.select("node", "root")
        if moved.where("root != old").isEmpty():
            return labels
