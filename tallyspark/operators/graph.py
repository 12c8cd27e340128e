"""Connected components of a bipartite node-token graph.

Nodes that share a token are linked. Rather than emitting every pair of nodes
behind a token (quadratic in a hot token), labels flow node -> token -> node:
each token takes the smallest label of its nodes, each node the smallest label
of its tokens, until nothing changes. Both steps are plain aggregations with
map-side combining, so a token shared by a third of all nodes is still one
partial aggregate per task.

Each round also replaces every label by its label's label if that is smaller. A
label is always a node of the same component, so the result stays the smallest
node id of the component, while the distance a label travels doubles each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.lineage import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``node`` and ``token``.
    Returns ``node, component``. Labels only ever decrease, so the rounds end by
    themselves. Every round is checkpointed, and one scalar decides whether
    another one is needed.
    """
    edges = edges.select("node", "token").where(F.col("node").isNotNull() & F.col("token").isNotNull()).distinct()
    edges = cut_lineage(edges)
    labels = cut_lineage(nodes.select("node").distinct().withColumn("component", F.col("node")))
    while True:
        token_min = edges.join(labels, "node").groupBy("token").agg(F.min("component").alias("token_component"))
        offered = edges.join(token_min, "token").groupBy("node").agg(F.min("token_component").alias("offered"))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        smallest = F.least("component", "offered", "further")  # skips nulls
        updated = cut_lineage(
            labels.join(offered, "node", "left")
            .join(further, "component", "left")
            .select("node", smallest.alias("component"), (smallest < F.col("component")).alias("_changed"))
        )
        labels = updated.drop("_changed")
        if updated.where("_changed").isEmpty():
            return labels
