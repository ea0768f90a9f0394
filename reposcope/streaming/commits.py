"""Commit table kept current from change records read as a stream.

A stateful aggregation keyed by change (repo_id, commit_id, path key,
kind) keeps each change's first observed record: one small struct per key,
whatever the size of the commit.  Repeats and re-reports arriving at any
delay only update that struct, so nothing counts twice; no watermark is
set, since re-reports may arrive at any delay.  Author and message are kept
once per commit, in a row of their own without path and kind, and not with each changed file.

After every micro-batch the changes it touched are added to the stored
table, and nothing else is written.  Readers fold them to one row per change
and aggregate those to commits as the batch commit log does.  Updated rows
carry full values, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.operators.changes import (
    CHANGE_KEY, COMMIT_PAYLOAD, first_records, keyed_records, split_invalid,
)
from reposcope.plans.change_log import add_messages, build_commit_log
from reposcope.session import fresh_dir
from reposcope.sources.batches import BatchTable, stream_path
from reposcope.sources.tables import FILE_VERSIONS, table_path
from reposcope.streaming.sink import use_state_store


def commits_of(rows: DataFrame) -> DataFrame:
    """The commit table from the rows of changes and those that hold a commit's author and message."""
    changes = rows.filter(F.col("path").isNotNull()).drop("author", "message")
    return add_messages(build_commit_log(changes),
                        rows.filter(F.col("path").isNull()).select("repo_id", "commit_id", "author", "message"))


COMMIT_TABLE = BatchTable(
    schema="repo_id long, commit_id string, path string, change string, version_id long, "
           "first_observed_at timestamp_ntz, size_bytes long, author string, message string, "
           "committed_at timestamp_ntz",
    fold=first_records, view=commits_of)
_FIRST = ["observed_at", "version_id"] + [c for c in COMMIT_PAYLOAD]


def change_state(records: DataFrame) -> DataFrame:
    """First observed record (observation time, record id, payload) of each change, and of each commit for its message."""
    valid, _ = split_invalid(records)
    keyed = keyed_records(valid, COMMIT_PAYLOAD)
    of_commit = {"author", "message"}
    fields = ["path", "change", *COMMIT_PAYLOAD]
    part = lambda held: F.struct(*[
        (F.col(c) if held(c) else F.lit(None).cast(keyed.schema[c].dataType)).alias(c) for c in fields])
    parts = F.explode(F.array(part(lambda c: c not in of_commit), part(lambda c: c in of_commit)))
    keyed = (keyed.select("repo_id", "commit_id", "observed_at", "version_id", parts.alias("part"))
             .select("repo_id", "commit_id", "observed_at", "version_id", "part.*"))
    return keyed.groupBy(*CHANGE_KEY).agg(F.min(F.struct(*_FIRST)).alias("first"))


def change_rows(state: DataFrame) -> DataFrame:
    """Change-log rows (as ``build_commit_log`` reads them) from the aggregated state."""
    return state.select(
        *CHANGE_KEY, F.col("first.version_id").alias("version_id"),
        F.col("first.observed_at").alias("first_observed_at"),
        *[F.col(f"first.{c}").alias(c) for c in COMMIT_PAYLOAD])


def run_commit_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that keeps the commit table at ``table_root``; returns the started query."""
    use_state_store(spark)
    reader = spark.readStream.schema(FILE_VERSIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = change_state(reader.parquet(stream_path(spark, source)))

    def add(batch: DataFrame, batch_id: int) -> None:
        COMMIT_TABLE.add(batch.sparkSession, table_root, change_rows(batch))

    writer = (state.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(add))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_commits(spark: SparkSession, table_root: str) -> DataFrame:
    """Commit table after all batches added so far."""
    return COMMIT_TABLE.read(spark, table_root)


def stream_commit_log(spark: SparkSession, root: str) -> DataFrame:
    """Commit table after streaming all of ``file_versions`` under ``root``."""
    work = fresh_dir(spark, "stream_commit_log")
    query = run_commit_stream(spark, table_path(root, "file_versions"), f"{work}/table",
                              f"{work}/checkpoint")
    query.awaitTermination()
    return COMMIT_TABLE.compact(spark, f"{work}/table")
