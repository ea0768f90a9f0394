"""Weekly activity of repositories split into steady periods."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reposcope.operators.aggregates import with_scalar
from reposcope.plans.inputs import changes

# Python workers rebuild this module's UDFs from their pickled code, so they
# run where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_periods(weeks: np.ndarray, counts: np.ndarray, last: int) -> list[list[int]]:
    """[first week, last week, commits] of each steady period from the first active week to week ``last``.

    ``weeks`` are the numbers of the weeks with commits and ``counts`` their
    commits.  A period has one rate of commits a week (Poisson).  The split has the
    highest likelihood after a charge of log(weeks) for every further period,
    which keeps chance variation from splitting one.  Within idle weeks a break is always best
    at either end, so only the borders of active weeks are tried and the work
    does not depend on how long a repository lay idle.
    """
    order = np.argsort(weeks)
    weeks, counts = weeks[order], counts[order]
    edges = np.unique(np.concatenate([weeks, weeks + 1, [last + 1]]))
    so_far = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(weeks, edges)]
    charge = np.log(edges[-1] - edges[0])
    best, came_from = np.zeros(len(edges)), np.zeros(len(edges), int)
    for end in range(1, len(edges)):
        n, length = so_far[end] - so_far[:end], edges[end] - edges[:end]
        cost = best[:end] + charge - n * np.log(np.maximum(n, 1) / length)
        came_from[end] = cost.argmin()
        best[end] = cost[came_from[end]]
    periods, end = [], len(edges) - 1
    while end:
        start = came_from[end]
        periods.append([int(edges[start]), int(edges[end]) - 1, int(so_far[end] - so_far[start])])
        end = start
    return periods[::-1]


@F.pandas_udf(T.ArrayType(T.ArrayType(T.LongType())))
def steady_periods(weeks: pd.Series, counts: pd.Series, last: pd.Series) -> pd.Series:
    """``best_periods`` of each repository."""
    return pd.Series([best_periods(*row) for row in zip(weeks, counts, last)])


def build_activity_change_points(ch: DataFrame) -> DataFrame:
    """Steady periods of every repository with a dated commit, from its first commit to the collection's last report.

    One row per period: repo_id; period, from 1; first_week and last_week, as their Mondays; n_commits;
    commits_per_week; and trend, what the period began with: taken up, sped up, slowed down, paused (no commits until
    work went on) or abandoned (none since).  Commits are counted per week first, so however busy a repository is, only one
    number a week is gathered for it.  Commits without a time are left out.
    """
    monday = F.lit("1970-01-05").cast("date")
    week = lambda time: F.floor(F.datediff(F.col(time).cast("date"), monday) / 7)
    weekly = (ch.filter(F.col("committed_at").isNotNull()).groupBy("repo_id", "commit_id").agg(F.min("committed_at").alias("at"))
              .groupBy("repo_id", week("at").alias("week")).agg(F.count(F.lit(1)).alias("n")))
    series = weekly.groupBy("repo_id").agg(F.collect_list(F.struct("week", "n")).alias("s"), F.max("week").alias("last_commit"))
    reported = ch.agg(F.max(week("first_observed_at")).alias("last_report"))
    periods = with_scalar(series, reported).select("repo_id", F.posexplode(steady_periods(
        F.col("s.week"), F.col("s.n"), F.greatest("last_commit", "last_report"))).alias("at", "p"))
    rates = periods.select(
        "repo_id", (F.col("at") + 1).cast("bigint").alias("period"),
        *[F.date_add(monday, (F.col("p")[k] * 7).cast("int")).alias(name) for k, name in enumerate(["first_week", "last_week"])],
        F.col("p")[2].alias("n_commits"), (F.col("p")[2] / (F.col("p")[1] - F.col("p")[0] + 1)).alias("commits_per_week"))
    in_order = Window.partitionBy("repo_id").orderBy("period")
    before, after = F.lag("commits_per_week").over(in_order), F.lead("period").over(in_order)
    return rates.withColumn("trend", F.when(before.isNull(), "taken up")
                            .when((F.col("n_commits") == 0) & after.isNull(), "abandoned").when(F.col("n_commits") == 0, "paused")
                            .when(F.col("commits_per_week") > before, "sped up").otherwise("slowed down"))


def activity_change_points(spark: SparkSession, root: str) -> DataFrame:
    """When each repository was taken up, sped up, slowed down, paused or abandoned."""
    return build_activity_change_points(changes(spark, root, ["committed_at"]))
