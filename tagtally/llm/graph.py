"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import settled


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a, b``), named after its smallest node.

    Every node takes the smallest name among its neighbours', then the name that this node has taken
    itself, until no name changes; a chain halves with each turn. Names are written after each turn.
    """
    both = settled(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = settled(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component")), "components")
    while True:
        near = (both.join(names.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        nearer = names.join(near, "node").select("node", "component", F.least("component", "near").alias("near"))
        jump = names.select(F.col("node").alias("near"), F.col("component").alias("far"))
        turned = settled(nearer.join(jump, "near").select(
            "node", F.least("near", "far").alias("component"),
            (F.least("near", "far") != F.col("component")).alias("changed")), "components")
        names = turned.select("node", "component")
        if not turned.where("changed").limit(1).count():
            return names
