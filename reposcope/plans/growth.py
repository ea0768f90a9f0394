"""How the collection grew: live files and bytes month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reposcope.functions.times import hour_of
from reposcope.operators.changes import EVENT_PAYLOAD
from reposcope.operators.events import FILE_KEY, ORDER_FIELDS, file_events
from reposcope.operators.neighbours import with_neighbours
from reposcope.plans.inputs import changes
from reposcope.plans.sql_fragments import CHANGES_CTE, EVENTS_CTE


def build_live_bytes_over_time(ch: DataFrame) -> DataFrame:
    """Live files and their bytes at the end of each month with a change, per repository and for all (null repo_id).

    Every file event is turned into what it adds to or takes from the totals,
    and those steps are summed per month before any running total, which
    therefore passes over one row a month however busy a repository is.  Changes without a
    commit time come before the first month.
    """
    events = with_neighbours(file_events(ch), FILE_KEY, ORDER_FIELDS, hour_of("order_at"), ["sets", "size_bytes"])
    size = lambda name: F.coalesce(F.col(name), F.lit(0))
    steps = events.groupBy("repo_id", F.trunc("committed_at", "month").alias("month")).agg(
        F.sum(F.col("sets") - size("prev_sets")).alias("files"),
        F.sum(size("size_bytes") - size("prev_size_bytes")).alias("bytes"))
    all_steps = steps.groupBy("month").agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
    both = steps.unionByName(all_steps.withColumn("repo_id", F.lit(None).cast("bigint")))
    so_far = Window.partitionBy("repo_id").orderBy(F.col("month").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return both.select("repo_id", "month", F.sum("files").over(so_far).alias("n_files"),
                       F.sum("bytes").over(so_far).alias("live_bytes")).filter(F.col("month").isNotNull())


def live_bytes_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Month by month, the live files and bytes of each repository and of the whole collection."""
    return build_live_bytes_over_time(changes(spark, root, EVENT_PAYLOAD))


# Stated by the time each content was live, not by steps.
LIVE_BYTES_OVER_TIME_SQL = f"""WITH {CHANGES_CTE}, {EVENTS_CTE},
spans AS (
  SELECT repo_id, sets, coalesce(size_bytes, 0) AS size, coalesce(committed_at, TIMESTAMP '0001-01-01') AS since,
         coalesce(lead(coalesce(committed_at, TIMESTAMP '0001-01-01')) OVER (
           PARTITION BY repo_id, file_path ORDER BY committed_at NULLS FIRST, first_observed_at, version_id, sets),
           TIMESTAMP '9999-01-01') AS until
  FROM events),
months AS (
  SELECT DISTINCT repo_id, date_trunc('month', committed_at) AS month FROM changes WHERE committed_at IS NOT NULL),
ends AS (
  SELECT repo_id, repo_id AS of_repo, month, month + INTERVAL 1 MONTH AS next_month FROM months
  UNION ALL
  SELECT r.repo_id, NULL, m.month, m.month + INTERVAL 1 MONTH
  FROM (SELECT DISTINCT month FROM months) m, (SELECT DISTINCT repo_id FROM changes) r)
SELECT e.of_repo AS repo_id, CAST(e.month AS DATE) AS month, count(s.repo_id) AS n_files,
       CAST(coalesce(sum(s.size), 0) AS BIGINT) AS live_bytes
FROM ends e LEFT JOIN spans s
  ON s.repo_id = e.repo_id AND s.sets = 1 AND s.since < e.next_month AND s.until >= e.next_month
GROUP BY e.of_repo, e.month"""
