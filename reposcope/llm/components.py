"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reposcope.llm import tables


def component_labels(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map every linked node to the smallest node of its component (node, label).

    Each round points the larger end of a link, and everything linked to it,
    at the smallest neighbour, until all links are stars around their smallest
    node.  Both steps aggregate before they shuffle and never gather the
    neighbours of a node, so a node with very many links is no hot task.  The
    number of rounds grows with the logarithm of a component's diameter.
    """
    edges = tables.kept(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("label"))
        .where("node != label").distinct(), "links")
    while True:
        # Large ends: every neighbour above a node moves to the node's smallest neighbour.
        both = edges.unionByName(edges.select(F.col("label").alias("node"), F.col("node").alias("label")))
        smallest = both.groupBy("node").agg(F.min("label").alias("least")).withColumn("least", F.least("least", "node"))
        raised = (both.where("label > node").join(smallest, "node")
                  .select(F.col("label").alias("node"), F.col("least").alias("label")))
        # Small ends: a node's other smaller neighbours join it below its smallest one.
        lowest = raised.groupBy("node").agg(F.min("label").alias("least"))
        joined = raised.join(lowest, "node")
        moved = tables.kept(
            joined.select(F.col("label").alias("node"), F.col("least").alias("label")).where("node != label")
            .unionByName(lowest.withColumnRenamed("least", "label")).distinct(), "links")
        # A forest of stars has one label per node and no label that is itself a node.
        loose = (moved.groupBy("node").count().where("count > 1").select("node")
                 .unionByName(moved.select("node").join(moved.select(F.col("label").alias("node")), "node", "left_semi")))
        edges = moved
        if loose.isEmpty():
            break
    return edges.unionByName(edges.select(F.col("label").alias("node"), "label").distinct())
