"""Merging new change records into the stored file snapshot.

The store (see ``reposcope.sources.batches``) takes in each batch's records,
collapsed to one row per change.  Folding keeps the first observed record of
every change, so repeats, re-reports and re-applied batches change nothing,
and a late record wins only where it is the latest event of its file.
Compaction stores the folded changes and the snapshot derived from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.operators.aggregates import with_scalar
from reposcope.operators.changes import (
    CHANGE_KEY, EVENT_PAYLOAD, dedupe_changes, first_records, keyed_records, split_invalid,
)
from reposcope.plans.snapshots import build_file_snapshot
from reposcope.session import fresh_dir
from reposcope.sources import read_table
from reposcope.sources.batches import BatchTable

# The stored changes keep what file events need, not authors or messages.
SNAPSHOT_TABLE = BatchTable(
    schema="repo_id long, commit_id string, path string, change string, first_observed_at timestamp_ntz, "
           "version_id long, old_path string, content_sha256 string, size_bytes long, committed_at timestamp_ntz",
    fold=first_records, view=build_file_snapshot)


def merge_batch(spark: SparkSession, store: str, raw: DataFrame) -> str:
    """Add raw change records to the store; returns the folder written for them."""
    valid, _ = split_invalid(raw)
    batch = dedupe_changes(keyed_records(valid, EVENT_PAYLOAD))
    return SNAPSHOT_TABLE.add(spark, store, batch.select(
        *CHANGE_KEY, "first_observed_at", "version_id", *EVENT_PAYLOAD))


def stored_snapshot(spark: SparkSession, store: str) -> DataFrame:
    """Live files after all batches merged so far."""
    return SNAPSHOT_TABLE.read(spark, store)


def split_at_median(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records observed before the median observation time, the rest)."""
    median = raw.agg(F.percentile_approx("observed_at", 0.5, 10000).alias("_median"))
    tagged = with_scalar(raw, median)
    older = tagged.filter(F.col("observed_at") < F.col("_median")).drop("_median")
    newer = tagged.filter(F.col("observed_at") >= F.col("_median")).drop("_median")
    return older, newer


def upsert_file_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Build the stored snapshot from the older half of the records, then merge the newer half."""
    older, newer = split_at_median(read_table(spark, root, "file_versions"))
    store = fresh_dir(spark, "file_snapshot_store")
    merge_batch(spark, store, older)
    SNAPSHOT_TABLE.compact(spark, store)
    merge_batch(spark, store, newer)
    return SNAPSHOT_TABLE.compact(spark, store)
