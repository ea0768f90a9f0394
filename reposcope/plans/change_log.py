"""Queries over the clean change log: ingest, commits, authors and mirrors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reposcope.functions.keys import author_key, clean_commit_time, mirror_key, path_key
from reposcope.functions.times import hour_of, micros_between, seconds_between
from reposcope.functions.unicode import casefold
from reposcope.operators.aggregates import count_when, rank_select, with_scalar
from reposcope.operators.neighbours import with_neighbours
from reposcope.operators.changes import change_log, dedupe_changes, is_valid, keyed_records, split_invalid
from reposcope.plans.inputs import changes
from reposcope.plans.sql_fragments import (
    CHANGES_CTE, COMMITS_CTE, MIRROR_KEY_SQL,
)
from reposcope.session import fresh_dir, storage_root
from reposcope.sources import read_table, write_table

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


# ---------------------------------------------------------------- ingest

def write_change_log(raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate, deduplicate and write the change log and its quarantine.

    Returns (change log, quarantine) read back from ``out_dir``.  The output
    depends only on the set of distinct input rows, so a rerun over the same
    or repeated input writes the same tables.
    """
    valid, quarantine = split_invalid(raw)
    log = write_table(dedupe_changes(keyed_records(valid)), f"{out_dir}/change_log")
    bad = write_table(quarantine, f"{out_dir}/change_log_quarantine")
    return log, bad


def ingest_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """Clean change log of ``file_versions``: one row per distinct change."""
    raw = read_table(spark, root, "file_versions")
    log, _ = write_change_log(raw, fresh_dir(spark, "ingest_file_versions"))
    return log


INGEST_FILE_VERSIONS_SQL = f"WITH {CHANGES_CTE} SELECT * FROM changes"


# ---------------------------------------------------------------- commits

def build_commit_log(ch: DataFrame) -> DataFrame:
    """One row per (repo_id, commit_id) with its values and change counts.

    Author, message and commit time come from the earliest observed record of
    the commit; fields the change log does not carry come out null, so a
    query that only counts commits never reads messages.  The distinct file
    count first groups by (commit, path), so a commit touching millions of
    files is pre-aggregated before its shuffle.
    """
    def field(name: str, kind: str):
        return F.col(name) if name in ch.columns else F.lit(None).cast(kind)

    return ch.groupBy("repo_id", "commit_id").agg(
        F.min(F.struct("first_observed_at", "version_id",
                       field("committed_at", "timestamp_ntz").alias("committed_at"),
                       field("author", "string").alias("author"),
                       field("message", "string").alias("message"))).alias("e"),
        F.countDistinct("path").alias("n_files"),
        count_when(F.col("change") == "A").alias("n_added"),
        count_when(F.col("change") == "M").alias("n_modified"),
        count_when(F.col("change") == "D").alias("n_deleted"),
        count_when(F.col("change") == "R").alias("n_renamed"),
        F.sum(F.when(F.col("change").isin("A", "M", "R"), field("size_bytes", "bigint"))).alias("bytes_added"),
        F.min("first_observed_at").alias("first_observed_at"),
    ).select(
        "repo_id", "commit_id",
        F.col("e.committed_at").alias("committed_at"),
        F.col("e.author").alias("author"),
        F.col("e.message").alias("message"),
        "n_files", "n_added", "n_modified", "n_deleted", "n_renamed",
        F.col("bytes_added").cast("bigint").alias("bytes_added"),
        "first_observed_at",
    )


def commit_messages(raw: DataFrame) -> DataFrame:
    """Author and message of every commit, from its earliest observed record.

    Taken straight from the raw records, so each task reduces a commit's
    message to one copy before the shuffle, however many files it changed.
    """
    return (raw.filter(is_valid()).groupBy("repo_id", "commit_id")
            .agg(F.min(F.struct("observed_at", "version_id", "author", "message")).alias("e"))
            .select("repo_id", "commit_id", "e.author", "e.message"))


def commits_with_messages(raw: DataFrame) -> DataFrame:
    """Commit table of raw records whose counts come from a change log without authors and messages."""
    return add_messages(build_commit_log(change_log(raw, ["size_bytes", "committed_at"])), commit_messages(raw))


def add_messages(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """The commit table with author and message taken from ``messages``."""
    return (commits.drop("author", "message").join(messages, ["repo_id", "commit_id"])
            .select(*commits.columns))


def commit_log(spark: SparkSession, root: str) -> DataFrame:
    """Commit table written from the clean change log."""
    return write_table(commits_with_messages(read_table(spark, root, "file_versions")), fresh_dir(spark, "commit_log"))


COMMIT_LOG_SQL = f"WITH {CHANGES_CTE}, {COMMITS_CTE} SELECT * FROM commits"


# ---------------------------------------------------------------- authors

def build_author_activity(ch: DataFrame) -> DataFrame:
    """Per author key: commits, repositories, changes and active period.

    Counted in three aggregation levels (commit, repository, author), each
    combined map-side, so a bot author with a large share of all commits
    never reaches one task as raw rows.
    """
    per_commit = (ch.select("repo_id", "commit_id", "committed_at",
                            author_key(F.col("author")).alias("author_key"))
                  .groupBy("author_key", "repo_id", "commit_id")
                  .agg(F.count(F.lit(1)).alias("n_changes"),
                       F.min("committed_at").alias("first_at"),
                       F.max("committed_at").alias("last_at")))
    per_repo = per_commit.groupBy("author_key", "repo_id").agg(
        F.count(F.lit(1)).alias("n_commits"), F.sum("n_changes").alias("n_changes"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    per_author = per_repo.groupBy("author_key").agg(
        F.sum("n_commits").alias("n_commits"), F.count(F.lit(1)).alias("n_repos"),
        F.sum("n_changes").alias("n_changes"),
        F.min("first_at").alias("first_commit_at"), F.max("last_at").alias("last_commit_at"))
    total = (ch.groupBy("repo_id", "commit_id").agg(F.lit(1).alias("_one"))
             .agg(F.count(F.lit(1)).alias("_all_commits")))
    return with_scalar(per_author, total).select(
        "author_key", F.col("n_commits").cast("bigint").alias("n_commits"), "n_repos",
        F.col("n_changes").cast("bigint").alias("n_changes"), "first_commit_at", "last_commit_at",
        (F.col("n_commits") / F.col("_all_commits")).alias("share_commits"))


def author_activity(spark: SparkSession, root: str) -> DataFrame:
    """Commit activity per author key, with each author's share of all commits."""
    return build_author_activity(changes(spark, root, ["author", "committed_at"]))


AUTHOR_ACTIVITY_SQL = f"""WITH {CHANGES_CTE},
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT repo_id, commit_id FROM changes))
SELECT lower(trim(author)) AS author_key,
       count(DISTINCT (repo_id, commit_id)) AS n_commits,
       count(DISTINCT repo_id) AS n_repos,
       count(*) AS n_changes,
       min(committed_at) AS first_commit_at, max(committed_at) AS last_commit_at,
       count(DISTINCT (repo_id, commit_id)) / (SELECT n FROM total) AS share_commits
FROM changes GROUP BY lower(trim(author))"""


# ---------------------------------------------------------------- daily activity

def build_repo_daily_activity(ch: DataFrame) -> DataFrame:
    """Commits, changes and distinct authors per repository and commit day."""
    return (ch.filter(F.col("committed_at").isNotNull())
            .select("repo_id", "commit_id", F.to_date("committed_at").alias("day"),
                    casefold(F.col("author")).alias("author_cf"))
            .groupBy("repo_id", "day")
            .agg(F.countDistinct("commit_id").alias("n_commits"),
                 F.count(F.lit(1)).alias("n_changes"),
                 F.countDistinct("author_cf").alias("n_authors")))


def repo_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and day: commits, changes and active authors."""
    return build_repo_daily_activity(changes(spark, root, ["author", "committed_at"]))


REPO_DAILY_ACTIVITY_SQL = f"""WITH {CHANGES_CTE}
SELECT repo_id, CAST(committed_at AS DATE) AS day, count(DISTINCT commit_id) AS n_commits,
       count(*) AS n_changes, count(DISTINCT lower(author)) AS n_authors
FROM changes WHERE committed_at IS NOT NULL GROUP BY ALL"""


# ---------------------------------------------------------------- late records

def build_late_change_records(ch: DataFrame) -> DataFrame:
    """Changes first observed more than 30 days after their commit."""
    lag = micros_between("committed_at", "first_observed_at")
    return (ch.filter(F.col("committed_at").isNotNull() & (lag > F.lit(30 * DAY_MICROS)))
            .select("repo_id", "commit_id", "path", "change", "committed_at", "first_observed_at",
                    F.floor(lag / F.lit(DAY_MICROS)).cast("bigint").alias("lag_days")))


def late_change_records(spark: SparkSession, root: str) -> DataFrame:
    """Change records observed more than 30 days after their commit."""
    return build_late_change_records(changes(spark, root, ["committed_at"]))


LATE_CHANGE_RECORDS_SQL = f"""WITH {CHANGES_CTE}
SELECT repo_id, commit_id, path, change, committed_at, first_observed_at,
       CAST(floor(epoch_us(first_observed_at - committed_at) / 86400000000) AS BIGINT) AS lag_days
FROM changes
WHERE committed_at IS NOT NULL AND first_observed_at > committed_at + INTERVAL 30 DAY"""


# ---------------------------------------------------------------- top repositories

def build_top_active_repositories(ch: DataFrame, repos: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` repositories with the most changes, with owner and name.

    Top-k runs as a per-partition take-ordered followed by a merge of k rows
    per partition; only the k winners meet the catalog.
    """
    per_repo = ch.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_changes"),
                                         F.countDistinct("commit_id").alias("n_commits"))
    top = per_repo.orderBy(F.desc("n_changes"), F.asc("repo_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("n_changes"), F.asc("repo_id"))).cast("int"))
    names = repos.select("repo_id", "owner", "name").join(F.broadcast(top.select("repo_id")), "repo_id")
    return (ranked.join(names, "repo_id", "left")
            .select("rank", "repo_id", "owner", "name", "n_changes", "n_commits"))


def top_active_repositories(spark: SparkSession, root: str) -> DataFrame:
    """The ten repositories with the most changes."""
    return build_top_active_repositories(changes(spark, root, []),
                                         read_table(spark, root, "repositories"))


TOP_ACTIVE_REPOSITORIES_SQL = f"""WITH {CHANGES_CTE},
per_repo AS (SELECT repo_id, count(*) AS n_changes, count(DISTINCT commit_id) AS n_commits
             FROM changes GROUP BY repo_id)
SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, p.repo_id) AS INTEGER) AS rank,
       p.repo_id, r.owner, r.name, p.n_changes, p.n_commits
FROM per_repo p LEFT JOIN repositories r ON p.repo_id = r.repo_id
QUALIFY rank <= 10"""


# ---------------------------------------------------------------- mirrors

def distinct_records(raw: DataFrame) -> DataFrame:
    """Raw records with exact repeats removed (copies share their version_id)."""
    return raw.dropDuplicates(["version_id"])


def build_mirror_delivery_stats(raw: DataFrame) -> DataFrame:
    """Per mirror key: rows, exact repeats, re-reports, late rows and median lag.

    The raw table is read twice: once collapsed to one small row per record
    with its number of copies, kept for the counts and the median, and once
    for the mirror that first reported each change.  A mirror's re-reports
    are its valid records less the changes it was first to report.
    """
    storage_root(raw.sparkSession)
    keyed = raw.withColumn("mirror", mirror_key(F.col("mirror")))
    timed = keyed.withColumn("committed_at", clean_commit_time(F.col("committed_at")))
    records = (timed.select("version_id", "mirror", F.coalesce(is_valid(), F.lit(False)).alias("valid"),
                            micros_between("committed_at", "observed_at").alias("lag"))
               .groupBy("version_id")
               .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("mirror", "valid", "lag")).alias("r"))
               .select("copies", "r.*").checkpoint())
    totals = records.groupBy("mirror").agg(
        F.sum("copies").alias("n_rows"), F.sum(F.col("copies") - 1).alias("n_exact_repeats"),
        count_when(F.col("valid")).alias("n_valid"),
        count_when(F.col("lag") > F.lit(30 * DAY_MICROS)).alias("n_late"),
        F.count("lag").alias("n_lags"))
    first = (keyed.filter(is_valid())
             .groupBy("repo_id", "commit_id", path_key(F.col("path")).alias("path"), "change")
             .agg(F.min(F.struct("observed_at", "version_id", "mirror")).alias("first"))
             .groupBy(F.col("first.mirror").alias("mirror")).agg(F.count(F.lit(1)).alias("n_first")))
    target = totals.select("mirror", ((F.col("n_lags") + 1) / 2).cast("bigint").alias("rank"))
    median = rank_select(records.filter(F.col("lag").isNotNull()).select("mirror", "lag"), target,
                         ["mirror"], "lag", "rank", [HOUR_MICROS, 1_000_000, 1])
    return (totals.join(first, "mirror", "left").join(median, "mirror", "left")
            .select("mirror", "n_rows", "n_exact_repeats",
                    (F.col("n_valid") - F.coalesce("n_first", F.lit(0))).alias("n_rereports"), "n_late",
                    (F.col("lag") / F.lit(float(HOUR_MICROS))).alias("median_lag_hours")))


def mirror_delivery_stats(spark: SparkSession, root: str) -> DataFrame:
    """Delivery quality per mirror."""
    return build_mirror_delivery_stats(read_table(spark, root, "file_versions"))


MIRROR_DELIVERY_STATS_SQL = f"""WITH {CHANGES_CTE},
raw AS (SELECT *, {MIRROR_KEY_SQL} AS mkey FROM file_versions),
dist AS (SELECT DISTINCT * FROM raw),
lags AS (SELECT mkey, epoch_us(observed_at - committed_at) / 3600000000.0 AS lag_h
         FROM dist WHERE committed_at <> TIMESTAMP '1970-01-01 00:00:00'),
valid AS (SELECT * FROM dist WHERE repo_id IS NOT NULL AND commit_id IS NOT NULL
          AND path IS NOT NULL AND change IN ('A', 'M', 'D', 'R'))
SELECT r.mkey AS mirror, r.n_rows, r.n_rows - d.n_dist AS n_exact_repeats,
       coalesce(rr.n_rereports, 0) AS n_rereports, coalesce(l.n_late, 0) AS n_late,
       l.median_lag_hours
FROM (SELECT mkey, count(*) AS n_rows FROM raw GROUP BY mkey) r
LEFT JOIN (SELECT mkey, count(*) AS n_dist FROM dist GROUP BY mkey) d USING (mkey)
LEFT JOIN (SELECT mkey, count(*) AS n_rereports FROM valid
           WHERE version_id NOT IN (SELECT version_id FROM changes) GROUP BY mkey) rr USING (mkey)
LEFT JOIN (SELECT mkey, count(*) FILTER (WHERE lag_h > 720) AS n_late,
                  quantile_disc(lag_h, 0.5) AS median_lag_hours FROM lags GROUP BY mkey) l USING (mkey)"""


# ---------------------------------------------------------------- approximate

def build_approx_distinct_paths(keyed: DataFrame) -> DataFrame:
    """Count of distinct path hashes per repository, plus an overall row (repo_id null).

    A path is a 64-bit hash, so each task sends at most 16 bytes per path it
    holds; two paths of one repository share a hash about once in 2^64 pairs.
    """
    return (keyed.select("repo_id", F.xxhash64("path").alias("path")).distinct()
            .groupBy("repo_id").agg(F.count(F.lit(1)).alias("n"))
            .rollup("repo_id").agg(F.sum("n").alias("approx_paths")))


def approx_distinct_paths(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct file paths per repository and overall.

    Every record with a repository and a path counts, whatever its other
    fields, since a path was touched even when the record is unusable for
    the change log.
    """
    raw = read_table(spark, root, "file_versions")
    touched = (raw.filter(F.col("repo_id").isNotNull() & F.col("path").isNotNull())
               .select("repo_id", path_key(F.col("path")).alias("path")))
    return build_approx_distinct_paths(touched)


QUANTILES = [0.5, 0.9, 0.99]


def build_approx_report_lag_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate lag quantiles (seconds) per mirror from fixed-size sketches."""
    lagged = (distinct_records(raw)
              .withColumn("committed_at", clean_commit_time(F.col("committed_at")))
              .filter(F.col("committed_at").isNotNull())
              .select(mirror_key(F.col("mirror")).alias("mirror"),
                      seconds_between("committed_at", "observed_at").alias("lag")))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_mirror = lagged.groupBy("mirror").agg(
        F.percentile_approx("lag", qs, accuracy).alias("values"))
    return per_mirror.select(
        "mirror", F.posexplode("values").alias("i", "lag_seconds")
    ).select("mirror", qs[F.col("i")].alias("q"), F.col("lag_seconds").cast("bigint"))


def approx_report_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of the report delay per mirror."""
    return build_approx_report_lag_quantiles(read_table(spark, root, "file_versions"))


# ---------------------------------------------------------------- sessions

SESSION_GAP_MICROS = 60 * 60 * 1_000_000


def build_commit_sessions(commits: DataFrame) -> DataFrame:
    """Work sessions per (repository, author): gaps over 60 minutes split them.

    Exact and without one task per (repository, author): a commit's previous
    commit comes from the bucketed neighbour operator (hour buckets); a
    commit starts a session when that gap exceeds 60 minutes (exactly 60
    stays inside).  Each commit's session start is the latest start at or
    before it, found within its hour bucket or else carried over from the
    earlier buckets by a window over one row per bucket.  Sessions are then
    plain aggregates, combined map-side.
    """
    group = ["repo_id", "author_key"]
    timed = (commits.filter(F.col("committed_at").isNotNull() & F.col("author").isNotNull())
             .select("repo_id", "commit_id", "committed_at", "n_files",
                     author_key(F.col("author")).alias("author_key")))
    hour = hour_of("committed_at")
    linked = with_neighbours(timed, group, ["committed_at", "commit_id"], hour, ["committed_at"])
    gap = micros_between("prev_committed_at", "committed_at")
    starts = linked.withColumn("_hour", hour).withColumn(
        "_start", F.when(~F.col("has_prev") | (gap > F.lit(SESSION_GAP_MICROS)), F.col("committed_at")))
    in_hour = Window.partitionBy(*group, "_hour").orderBy("committed_at", "commit_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_hour = starts.groupBy(*group, "_hour").agg(F.max("_start").alias("_last_start"))
    earlier = Window.partitionBy(*group).orderBy("_hour") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = per_hour.select(*group, "_hour", F.max("_last_start").over(earlier).alias("_carried"))
    sessions = (starts.withColumn("_own", F.max("_start").over(in_hour))
                .join(carried, group + ["_hour"])
                .withColumn("session_start", F.coalesce("_own", "_carried")))
    return (sessions.groupBy(*group, "session_start")
            .agg(F.max("committed_at").alias("session_end"), F.count(F.lit(1)).alias("n_commits"),
                 F.sum("n_files").cast("bigint").alias("n_files"))
            .select("repo_id", "author_key", "session_start", "session_end", "n_commits", "n_files"))


def commit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Work sessions of each author in each repository."""
    return build_commit_sessions(build_commit_log(changes(spark, root, ["author", "committed_at"])))


COMMIT_SESSIONS_SQL = f"""WITH {CHANGES_CTE}, {COMMITS_CTE},
c AS (SELECT repo_id, lower(trim(author)) AS author_key, committed_at, n_files FROM commits
      WHERE committed_at IS NOT NULL AND author IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(committed_at) OVER w IS NULL
                      OR committed_at - lag(committed_at) OVER w > INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS brk
      FROM c WINDOW w AS (PARTITION BY repo_id, author_key ORDER BY committed_at)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY repo_id, author_key ORDER BY committed_at
                               ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT repo_id, author_key, min(committed_at) AS session_start, max(committed_at) AS session_end,
       count(*) AS n_commits, CAST(sum(n_files) AS BIGINT) AS n_files
FROM s GROUP BY repo_id, author_key, sid"""


# ---------------------------------------------------------------- shared contents

def build_shared_contents(ch: DataFrame) -> DataFrame:
    """Contents present at two or more (repository, path) pairs.

    Three aggregation levels (content+repo+path, content+repo, content), each
    combined map-side, so a content copied into most repositories stays cheap.
    """
    live = ch.filter(F.col("content_sha256").isNotNull() & F.col("change").isin("A", "M", "R"))
    pairs = live.groupBy("content_sha256", "repo_id", "path").agg(
        F.min("committed_at").alias("first_at"), F.min("size_bytes").alias("size"))
    repos = pairs.groupBy("content_sha256", "repo_id").agg(
        F.count(F.lit(1)).alias("n_paths"), F.min("first_at").alias("first_at"),
        F.min("size").alias("size"))
    return (repos.groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("n_repos"), F.sum("n_paths").alias("n_paths"),
        F.min("first_at").alias("first_seen_at"), F.min("size").alias("size_bytes"))
        .filter(F.col("n_paths") >= 2)
        .select("content_sha256", "n_repos", F.col("n_paths").cast("bigint"), "first_seen_at",
                "size_bytes"))


def shared_contents(spark: SparkSession, root: str) -> DataFrame:
    """Contents that appear in more than one repository or path."""
    return build_shared_contents(changes(spark, root, ["content_sha256", "size_bytes", "committed_at"]))


SHARED_CONTENTS_SQL = f"""WITH {CHANGES_CTE}
SELECT content_sha256, count(DISTINCT repo_id) AS n_repos, count(DISTINCT (repo_id, path)) AS n_paths,
       min(committed_at) AS first_seen_at, min(size_bytes) AS size_bytes
FROM changes WHERE content_sha256 IS NOT NULL AND change IN ('A', 'M', 'R')
GROUP BY content_sha256 HAVING count(DISTINCT (repo_id, path)) >= 2"""


def setting_changes(ch: DataFrame) -> DataFrame:
    """Changes that set a known content at their path (adds, modifications, renames)."""
    return ch.filter(F.col("content_sha256").isNotNull() & F.col("change").isin("A", "M", "R"))


def first_setting() -> Column:
    """Orderable struct of a setting change; its minimum is the earliest with a valid clock.

    Ordered by commit time, then first report and version id; null for a
    bad clock, so such changes never win.
    """
    return F.when(F.col("committed_at").isNotNull(), F.struct(
        "committed_at", "first_observed_at", "version_id", "repo_id", "path", "commit_id"))


def content_origin_repos(ch: DataFrame) -> DataFrame:
    """(content_sha256, origin_repo_id) for every content set by a change with a valid clock."""
    return (setting_changes(ch).groupBy("content_sha256").agg(F.min(first_setting()).alias("origin"))
            .select("content_sha256", F.col("origin.repo_id").alias("origin_repo_id"))
            .filter(F.col("origin_repo_id").isNotNull()))


def build_content_origin(ch: DataFrame) -> DataFrame:
    """Where each content held by two or more repositories first appeared.

    The origin is the earliest change setting the content (by commit time,
    then first report and version id); changes with a bad clock cannot be
    placed in time and are not candidates, so a content seen only with bad
    clocks has no origin.  Two aggregation levels (content+repo, content),
    each a minimum or count combined map-side, so a content copied into most
    repositories is never gathered in one task.
    """
    per_repo = setting_changes(ch).groupBy("content_sha256", "repo_id").agg(
        F.min(first_setting()).alias("first"))
    return (per_repo.groupBy("content_sha256")
            .agg(F.count(F.lit(1)).alias("n_repos"), F.min("first").alias("origin"),
                 F.max("first.committed_at").alias("last_repo_first_at"))
            .filter(F.col("n_repos") >= 2)
            .select("content_sha256", F.col("origin.repo_id").alias("origin_repo_id"),
                    F.col("origin.path").alias("origin_path"),
                    F.col("origin.commit_id").alias("origin_commit_id"),
                    F.col("origin.committed_at").alias("origin_committed_at"),
                    "n_repos", "last_repo_first_at"))


def content_origin(spark: SparkSession, root: str) -> DataFrame:
    """First repository, path and commit of every content copied across repositories."""
    return build_content_origin(changes(spark, root, ["content_sha256", "committed_at"]))


CONTENT_ORIGIN_SQL = f"""WITH {CHANGES_CTE},
setting AS (SELECT * FROM changes WHERE content_sha256 IS NOT NULL AND change IN ('A', 'M', 'R')),
per_content AS (
  SELECT content_sha256, count(DISTINCT repo_id) AS n_repos FROM setting GROUP BY content_sha256
  HAVING count(DISTINCT repo_id) >= 2),
per_repo AS (
  SELECT content_sha256, repo_id, min(committed_at) AS first_at FROM setting GROUP BY ALL),
spread AS (SELECT content_sha256, max(first_at) AS last_repo_first_at FROM per_repo GROUP BY ALL),
origin AS (
  SELECT content_sha256, repo_id, path, commit_id, committed_at FROM setting
  WHERE committed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY content_sha256
                             ORDER BY committed_at, first_observed_at, version_id) = 1)
SELECT c.content_sha256, o.repo_id AS origin_repo_id, o.path AS origin_path, o.commit_id AS origin_commit_id,
       o.committed_at AS origin_committed_at, c.n_repos, s.last_repo_first_at
FROM per_content c JOIN spread s USING (content_sha256) LEFT JOIN origin o USING (content_sha256)"""


# ---------------------------------------------------------------- quarantine

def build_file_version_quarantine(raw: DataFrame) -> DataFrame:
    """Records that cannot enter the change log, once each, with the reason."""
    _, quarantine = split_invalid(raw)
    return quarantine


def file_version_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid change records (missing ids, path or kind, unknown kind) with their reason."""
    return build_file_version_quarantine(read_table(spark, root, "file_versions"))


FILE_VERSION_QUARANTINE_SQL = """
SELECT DISTINCT *, CASE WHEN repo_id IS NULL THEN 'null repo_id'
                        WHEN commit_id IS NULL THEN 'null commit_id'
                        WHEN path IS NULL THEN 'null path'
                        WHEN change IS NULL THEN 'null change'
                        ELSE 'unknown change' END AS reason
FROM file_versions
WHERE repo_id IS NULL OR commit_id IS NULL OR path IS NULL OR change IS NULL
   OR change NOT IN ('A', 'M', 'D', 'R')"""
