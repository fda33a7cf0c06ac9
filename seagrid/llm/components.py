"""Connected groups of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seagrid.plans.workspace import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the undirected links (a, b); a group's label is its smallest node.

    Each round a node takes the smallest label around it and then the label of
    its label, so the rounds grow with the logarithm of a group's diameter.
    Labels are partially aggregated before they move, which spreads a hub's links.
    """
    ends = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ends = materialize(ends.distinct(), "component_links")
    labels = materialize(ends.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"), "component_labels")
    while True:
        around = ends.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(around.withColumnRenamed("a", "node"), "node").select("node", "label", F.least("label", "near").alias("next"))
        far = labels.select(F.col("node").alias("next"), F.col("label").alias("jump"))
        moved = step.join(far, "next").select("node", F.least("next", "jump").alias("label"), (F.least("next", "jump") != F.col("label")).alias("changed"))
        moved = materialize(moved, "component_labels")
        labels = moved.select("node", "label")
        if moved.where("changed").isEmpty():
            return labels
