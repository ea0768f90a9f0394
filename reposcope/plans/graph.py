"""Clusters of repositories that share file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.plans.inputs import changes
from reposcope.plans.sql_fragments import CHANGES_CTE
from reposcope.session import storage_root


# Keys that the links of one repository are spread over.
SPREAD = 16


def content_links(ch: DataFrame) -> DataFrame:
    """Undirected links (src, dst) between repositories sharing a content.

    Each content links every repository holding it to the smallest of them:
    a star per content instead of all pairs, which keeps the same connected
    components with one link per (content, repository) however many
    repositories share it.
    """
    holders = (ch.filter(F.col("content_sha256").isNotNull() & F.col("change").isin("A", "M", "R"))
               .select("content_sha256", "repo_id").distinct())
    hubs = holders.groupBy("content_sha256").agg(F.min("repo_id").alias("hub"))
    star = (holders.join(hubs, "content_sha256")
            .filter(F.col("repo_id") != F.col("hub"))
            .select(F.col("repo_id").alias("src"), F.col("hub").alias("dst"))
            .distinct())
    return star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node of the node's component.

    Each round takes the smallest label among a node's neighbours, then
    jumps every label to its own label (pointer jumping), which shortens
    chains by half per round.  Links are partitioned and checkpointed once, so
    rounds move only labels.  The links of one node are spread over SPREAD
    keys and each label is sent to all of them, so a node linked to most
    others is not one task.  Labels are checkpointed every round with their
    previous value, so the plan stays short however many rounds a
    long chain needs, and the loop ends when a count over the checkpointed
    labels finds none changed (no data moves to the driver).
    """
    storage_root(links.sparkSession)
    links = (links.withColumn("part", F.pmod(F.xxhash64("dst"), F.lit(SPREAD)).cast("int"))
             .repartition("src", "part").checkpoint())
    labels = (links.groupBy("src").agg(F.min("dst").alias("m"))
              .select(F.col("src").alias("node"), F.least("src", "m").alias("label"))
              .checkpoint())
    while True:
        sent = labels.select(F.col("node").alias("src"), "label",
                             F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
        via_links = (links.join(sent, ["src", "part"])
                     .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("seen")))
        stepped = (labels.join(via_links, "node", "left")
                   .select("node", F.col("label").alias("before"),
                           F.least("label", F.coalesce("seen", "label")).alias("label")))
        parent = stepped.select(F.col("node").alias("p"), F.col("label").alias("grand"))
        jumped = (stepped.join(parent, stepped.label == parent.p, "left")
                  .select("node", "before", F.least("label", F.coalesce("grand", "label")).alias("label"))
                  .checkpoint())
        changed = jumped.filter(F.col("label") != F.col("before")).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    return labels


def build_content_copy_graph(ch: DataFrame) -> DataFrame:
    """Repositories with at least one link, their cluster id and cluster size."""
    labels = connected_components(content_links(ch))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("repo_id"), F.col("label").alias("cluster_id"), "cluster_size")


def content_copy_graph(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of repositories linked by shared contents."""
    return build_content_copy_graph(changes(spark, root, ["content_sha256"]))


CONTENT_COPY_GRAPH_SQL = f"""WITH RECURSIVE {CHANGES_CTE},
holders AS (
  SELECT DISTINCT content_sha256, repo_id FROM changes
  WHERE content_sha256 IS NOT NULL AND change IN ('A', 'M', 'R')
),
e AS (
  SELECT DISTINCT a.repo_id AS src, b.repo_id AS dst
  FROM holders a JOIN holders b ON a.content_sha256 = b.content_sha256 AND a.repo_id <> b.repo_id
),
reach(node, other) AS (
  SELECT src, src FROM e
  UNION
  SELECT r.node, e.dst FROM reach r JOIN e ON r.other = e.src
)
SELECT node AS repo_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM reach GROUP BY node"""
