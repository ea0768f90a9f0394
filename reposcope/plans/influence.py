"""Ranking of repositories by how much of the collection was copied from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.operators.aggregates import with_scalar
from reposcope.plans.change_log import setting_changes
from reposcope.plans.claims import earliest_commits
from reposcope.plans.inputs import changes
from reposcope.session import fresh_dir
from reposcope.sources import write_table

PASSED_ON = 0.85    # share of a repository's rank that goes to those it copied from
TOLERANCE = 0.0005  # largest relative error of a rank
STEPS = 4           # steps between two stored states


def copy_links(ch: DataFrame) -> DataFrame:
    """(copier, source, n): distinct contents a repository has that first appeared in another one."""
    held = setting_changes(ch).select("content_sha256", F.col("repo_id").alias("copier")).distinct()
    origins = earliest_commits(ch).select("content_sha256", F.col("repo_id").alias("source"))
    return (held.join(origins, "content_sha256").filter("copier <> source")
            .groupBy("copier", "source").agg(F.count(F.lit(1)).alias("n")))


def build_copy_influence(ch: DataFrame) -> DataFrame:
    """Rank of every repository: an equal base, and a share of the rank of each repository that copied from it.

    Repositories that copy nothing spread their rank evenly, which only
    raises the base.  So ranks are solved for a base of one and scaled to sum to one at the end.
    Each step adds what is passed on over one more copy.  If no repository gets more than some
    amount in a step, all further steps together raise no rank by more than that share of it, since
    every repository has a base of one.  So the number of steps does not grow with the number of repositories.
    Links and ranks meet where they are stored and are not broadcast, so no step passes through the driver.
    """
    spark = ch.sparkSession
    found = write_table(copy_links(ch), fresh_dir(spark, "copy_links"))
    copied = found.groupBy("copier").agg(F.sum("n").alias("all"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (found.join(copied, "copier").select("copier", "source", (PASSED_ON * F.col("n") / F.col("all")).alias("share"))
             .repartition(parts, "copier").sortWithinPartitions("copier").checkpoint())
    repos = ch.select("repo_id").distinct()
    # What the last step passed on, and the rank so far; every rank is at least one.
    state = write_table(repos.select("repo_id", F.lit(1.0).alias("step"), F.lit(1.0).alias("rank")),
                        fresh_dir(spark, "copy_ranks"))
    while True:
        for _ in range(STEPS):
            passed = (links.join(state.select(F.col("repo_id").alias("copier"), "step").hint("merge"), "copier")
                      .groupBy(F.col("source").alias("repo_id")).agg(F.sum(F.col("share") * F.col("step")).alias("passed")))
            state = state.join(passed.hint("merge"), "repo_id", "left").select(
                "repo_id", F.coalesce("passed", F.lit(0.0)).alias("step"),
                (F.col("rank") + F.coalesce("passed", F.lit(0.0))).alias("rank"))
        state = write_table(state, fresh_dir(spark, "copy_ranks"))
        if (state.agg(F.max("step")).first()[0] or 0.0) <= TOLERANCE:
            break
    copies = found.groupBy(F.col("source").alias("repo_id")).agg(F.count(F.lit(1)).alias("n_copiers"))
    held = (setting_changes(ch).select("content_sha256", F.col("repo_id").alias("copier"))
            .join(earliest_commits(ch), "content_sha256").filter("copier <> repo_id")
            .groupBy("repo_id").agg(F.countDistinct("content_sha256").alias("n_contents")))
    total = state.agg(F.sum("rank").alias("_total"))
    return with_scalar(state.join(copies, "repo_id", "left").join(held, "repo_id", "left"), total).select(
        "repo_id", F.coalesce("n_contents", F.lit(0)).alias("n_contents"),
        F.coalesce("n_copiers", F.lit(0)).alias("n_copiers"), (F.col("rank") / F.col("_total")).alias("influence"))


def copy_influence(spark: SparkSession, root: str) -> DataFrame:
    """Repositories ranked by how much was copied from them, directly or through copies of copies."""
    ch = write_table(changes(spark, root, ["content_sha256", "committed_at"]), fresh_dir(spark, "change_log"))
    return build_copy_influence(ch)
