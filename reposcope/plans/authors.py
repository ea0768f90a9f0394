"""Which commit authors are automated, learned from their commit patterns.

Each author key gets behavioural features from the commit table:

* ``n_commits``, ``n_repos`` and ``repos_per_commit``: bots touch many
  repositories;
* ``template_share``: share of the author's commits whose message, with
  digits and hex runs masked, is the author's most common message shape;
* ``hour_entropy``: entropy (bits) of the commit hour of day; schedulers
  commit around the clock;
* ``night_share``: share of commits between 00:00 and 06:00;
* ``files_per_commit`` and ``empty_message_share``.

Every feature is an aggregate that combines map-side (per author and
shape, per author and hour, then per author), so an author holding a large
share of all commits is reduced before any shuffle.

A handle that says it is a bot ("bot" as a word or suffix, "[bot]") is a
weak label.  A logistic regression on the standardised behavioural
features (the handle itself is not a feature) is fitted to those labels
with Spark ML, and every author is scored, so authors that behave like the
named bots are found even when their handle does not say so.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.functions.keys import author_key
from reposcope.operators.aggregates import count_when, with_scalar
from reposcope.plans.change_log import commits_with_messages
from reposcope.sources import read_table

# Volume alone does not mark automation (heavy contributors commit a lot),
# so the commit count is reported but not learned from.
FEATURES = ["log_repos", "repos_per_commit", "template_share", "hour_entropy",
            "night_share", "files_per_commit", "empty_message_share"]

# Handles that declare automation: "bot" as a separate word or a "-bot",
# "_bot" or "[bot]" suffix.
BOT_HANDLE = r"(^|[^a-z])bot([^a-z]|$)|\[bot\]$"


def message_shape(message):
    """Hash of the whole message lower-cased, hex and digit runs masked, white space collapsed.

    Grouping by the hash keeps the key small however long the message is.
    """
    m = F.lower(F.coalesce(message, F.lit("")))
    m = F.regexp_replace(m, r"\b[0-9a-f]{7,}\b", "<hex>")
    m = F.regexp_replace(m, r"[0-9]+", "<n>")
    return F.xxhash64(F.regexp_replace(m, r"\s+", " "))


def author_features(commits: DataFrame) -> DataFrame:
    """One row of behavioural features per author key (null authors excluded)."""
    c = (commits.filter(F.col("author").isNotNull())
         .select("repo_id", "commit_id", "committed_at", "n_files", "message",
                 author_key(F.col("author")).alias("author_key")))
    base = c.groupBy("author_key").agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.countDistinct("repo_id").alias("n_repos"),
        F.avg("n_files").alias("files_per_commit"),
        F.avg((F.coalesce(F.length(F.trim("message")), F.lit(0)) == 0).cast("double"))
        .alias("empty_message_share"))
    shapes = (c.groupBy("author_key", message_shape(F.col("message")).alias("shape"))
              .agg(F.count(F.lit(1)).alias("n"))
              .groupBy("author_key").agg(F.max("n").alias("top_shape")))
    timed = c.filter(F.col("committed_at").isNotNull())
    hours = (timed.groupBy("author_key", F.hour("committed_at").alias("h"))
             .agg(F.count(F.lit(1)).alias("n")))
    entropy = (hours.join(hours.groupBy("author_key").agg(F.sum("n").alias("t")), "author_key")
               .withColumn("p", F.col("n") / F.col("t"))
               .groupBy("author_key").agg(
                   (-F.sum(F.col("p") * F.log2("p"))).alias("hour_entropy"),
                   F.sum(F.when(F.col("h") < 6, F.col("n"))).alias("night"),
                   F.first("t").alias("timed")))
    return (base.join(shapes, "author_key").join(entropy, "author_key", "left")
            .select("author_key", "n_commits", "n_repos",
                    F.log1p("n_commits").alias("log_commits"), F.log1p("n_repos").alias("log_repos"),
                    (F.col("n_repos") / F.col("n_commits")).alias("repos_per_commit"),
                    (F.col("top_shape") / F.col("n_commits")).alias("template_share"),
                    F.coalesce("hour_entropy", F.lit(0.0)).alias("hour_entropy"),
                    F.coalesce(F.col("night") / F.col("timed"), F.lit(0.0)).alias("night_share"),
                    "files_per_commit", "empty_message_share"))


def build_bot_commit_detection(commits: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per author key: features, handle hint, learned bot probability and decision."""
    feats = author_features(commits).withColumn(
        "name_hint", F.col("author_key").rlike(BOT_HANDLE)).cache()
    labelled = feats.withColumn("label", F.col("name_hint").cast("double"))
    # Balance the few named bots against the many people.
    counts = labelled.agg(count_when(F.col("label") == 1).alias("_pos"), F.count(F.lit(1)).alias("_all"))
    weighted = with_scalar(labelled, counts).withColumn(
        "weight", F.when(F.col("label") == 1, F.col("_all") / F.greatest(F.col("_pos"), F.lit(1)))
        .otherwise(F.lit(1.0))).drop("_pos", "_all")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=0.1, maxIter=50),
    ])
    has_both = weighted.select("label").distinct().count() == 2
    if has_both:
        scored = pipeline.fit(weighted).transform(weighted).withColumn(
            "bot_probability", vector_to_array("probability")[1])
    else:
        scored = weighted.withColumn("bot_probability", F.col("label"))
    return scored.select(
        "author_key", "n_commits", "n_repos", "repos_per_commit", "template_share", "hour_entropy",
        "night_share", "files_per_commit", "empty_message_share", "name_hint", "bot_probability",
        (F.col("bot_probability") >= threshold).alias("is_bot"))


def bot_commit_detection(spark: SparkSession, root: str) -> DataFrame:
    """Authors scored as automated or human from their commit patterns."""
    return build_bot_commit_detection(commits_with_messages(read_table(spark, root, "file_versions")))
