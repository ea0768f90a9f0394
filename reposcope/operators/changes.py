"""Clean change log from raw mirror records.

Mirrors deliver some records twice as identical rows, and a second mirror
may report a change again under a new record id and a later time.  A change
is identified by (repo_id, commit_id, path key, change kind); all records of
a change collapse to the one observed first (ties: lowest version_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reposcope.functions.keys import clean_commit_time, mirror_key, path_key

CHANGE_KEY = ["repo_id", "commit_id", "path", "change"]
CHANGE_KINDS = ["A", "M", "D", "R"]

CHANGE_LOG_COLUMNS = [
    "version_id", "repo_id", "commit_id", "path", "change", "old_path",
    "content_sha256", "size_bytes", "author", "message", "committed_at",
    "first_observed_at", "n_reports", "n_mirrors",
]

# Record fields carried along with the kept record of each change.
PAYLOAD = ["old_path", "content_sha256", "size_bytes", "author", "message",
           "committed_at", "mirror"]

# Payloads of the derived tables: file events, commits.
EVENT_PAYLOAD = ["old_path", "content_sha256", "size_bytes", "committed_at"]
COMMIT_PAYLOAD = ["size_bytes", "author", "message", "committed_at"]


def invalid_reason(df: DataFrame) -> Column:
    """Why a raw record cannot enter the change log, or null when it can."""
    return (F.when(F.col("repo_id").isNull(), F.lit("null repo_id"))
            .when(F.col("commit_id").isNull(), F.lit("null commit_id"))
            .when(F.col("path").isNull(), F.lit("null path"))
            .when(F.col("change").isNull(), F.lit("null change"))
            .when(~F.col("change").isin(*CHANGE_KINDS), F.lit("unknown change")))


def is_valid() -> Column:
    """Whether a raw record can enter the change log.

    Written as a plain conjunction so that Spark pushes the null checks and
    the kind test down into the parquet scan.
    """
    return (F.col("repo_id").isNotNull() & F.col("commit_id").isNotNull()
            & F.col("path").isNotNull() & F.col("change").isin(*CHANGE_KINDS))


def split_invalid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantined records with a reason; exact repeats once)."""
    valid = raw.filter(is_valid())
    quarantine = (raw.filter(~F.coalesce(is_valid(), F.lit(False)))
                  .withColumn("reason", invalid_reason(raw)).dropDuplicates())
    return valid, quarantine


def keyed_records(valid: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """Valid records with path, old_path and mirror as keys and the bad clock as null.

    ``payload`` names the record fields to carry (default: all); naming only
    what a query needs lets the scan skip the rest, such as long messages.
    """
    fields = PAYLOAD if payload is None else [c for c in PAYLOAD if c in payload or c == "mirror"]
    exprs = {
        "old_path": F.when(F.col("change") == "R", path_key(F.col("old_path"))).alias("old_path"),
        "committed_at": clean_commit_time(F.col("committed_at")).alias("committed_at"),
        "mirror": mirror_key(F.col("mirror")).alias("mirror"),
    }
    return valid.select(
        "version_id", "repo_id", "commit_id", path_key(F.col("path")).alias("path"), "change",
        "observed_at", *[exprs.get(c, F.col(c)) for c in fields])


def dedupe_changes(keyed: DataFrame) -> DataFrame:
    """One row per change from keyed records (see module docstring).

    A single shuffle on the change key serves both aggregation levels: the
    first collapses copies of one record id, the second picks the first
    observed record and counts reports and mirrors.  Copies never leave
    their change's partition, and the mirror set per change is bounded by
    the number of mirror hosts.  The record fields carried are those of
    ``keyed``.
    """
    fields = [c for c in PAYLOAD if c in keyed.columns]
    per_record = (
        keyed.repartition(*CHANGE_KEY)
        .groupBy(*CHANGE_KEY, "version_id")
        .agg(F.min(F.struct("observed_at", *fields)).alias("r"))
    )
    per_change = per_record.groupBy(*CHANGE_KEY).agg(
        F.min(F.struct(F.col("r.observed_at").alias("observed_at"),
                       F.col("version_id"),
                       *[F.col(f"r.{c}").alias(c) for c in fields])).alias("k"),
        F.count(F.lit(1)).alias("n_reports"),
        F.size(F.collect_set(F.col("r.mirror"))).cast("bigint").alias("n_mirrors"),
    )
    kept = {c: F.col(f"k.{c}").alias(c) for c in fields if c != "mirror"}
    kept.update({
        "version_id": F.col("k.version_id").alias("version_id"),
        "first_observed_at": F.col("k.observed_at").alias("first_observed_at"),
    })
    return per_change.select(*[kept.get(c, F.col(c)) for c in CHANGE_LOG_COLUMNS
                               if c in kept or c in CHANGE_KEY or c in ("n_reports", "n_mirrors")])


def first_records(rows: DataFrame) -> DataFrame:
    """The first observed row of every change, from rows that may hold a change several times."""
    first = ["first_observed_at", "version_id"]
    values = first + [c for c in rows.columns if c not in CHANGE_KEY + first]
    return (rows.groupBy(*CHANGE_KEY).agg(F.min(F.struct(*values)).alias("first"))
            .select(*CHANGE_KEY, *[F.col(f"first.{c}").alias(c) for c in values]))


def change_log(raw: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """Deduplicated change log of the valid raw records, carrying ``payload`` (default: all)."""
    valid, _ = split_invalid(raw)
    return dedupe_changes(keyed_records(valid, payload))
