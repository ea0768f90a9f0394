"""Hourly counts of uncredited copies per repository, from sightings read as a stream.

Sightings are audited as they arrive by a stream-static join with the
cleaned catalog, and uncredited ones are counted per (repository, hour of
seen_at, host) in a stateful aggregation: one count per key.  No watermark
is set, so a sighting that arrives late still updates its hour.  After
every batch the updated counts are added to the stored table, and nothing
else is written.  Counts only grow, so readers take the largest of each key
and sum them to alert rows; a replayed batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.functions.times import hour_of
from reposcope.plans.catalog import build_clean_repositories
from reposcope.plans.reposts import build_repost_credit_audit
from reposcope.session import fresh_dir
from reposcope.sources import read_table
from reposcope.sources.batches import BatchTable, stream_path
from reposcope.sources.tables import REPOST_SIGHTINGS, table_path
from reposcope.streaming.sink import use_state_store

ALERT_KEY = ["repo_id", "window_start"]
HOST_KEY = ALERT_KEY + ["host"]


def alert_state(sightings: DataFrame, clean_repos: DataFrame) -> DataFrame:
    """Per (repository, hour, host): uncredited sightings."""
    audit = build_repost_credit_audit(sightings, clean_repos)
    return (audit.filter(F.col("status") == "uncredited")
            .groupBy("repo_id",
                     hour_of("seen_at").alias("window_start"),
                     "host")
            .agg(F.count(F.lit(1)).alias("n_uncredited")))


def alert_rows(per_host: DataFrame) -> DataFrame:
    """Alert rows from per-host counts: uncredited sightings and distinct hosts per hour."""
    return per_host.groupBy(*ALERT_KEY).agg(
        F.sum("n_uncredited").cast("bigint").alias("n_uncredited"),
        F.count(F.lit(1)).alias("n_hosts"))


ALERT_TABLE = BatchTable(
    schema="repo_id long, window_start timestamp_ntz, host string, n_uncredited long",
    fold=lambda rows: rows.groupBy(*HOST_KEY).agg(F.max("n_uncredited").alias("n_uncredited")),
    view=alert_rows)


def run_alert_stream(spark: SparkSession, source: str, clean_repos: DataFrame, table_root: str,
                     checkpoint: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Start the stream that keeps the alert table at ``table_root``; returns the started query."""
    use_state_store(spark)
    reader = spark.readStream.schema(REPOST_SIGHTINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = alert_state(reader.parquet(stream_path(spark, source)), clean_repos)

    def add(batch: DataFrame, batch_id: int) -> None:
        ALERT_TABLE.add(batch.sparkSession, table_root, batch)

    writer = (state.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(add))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_alerts(spark: SparkSession, table_root: str) -> DataFrame:
    """Alert table after all batches added so far."""
    return ALERT_TABLE.read(spark, table_root)


def stream_uncredited_repost_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert table after streaming all of ``repost_sightings`` under ``root``."""
    work = fresh_dir(spark, "stream_uncredited_repost_alerts")
    clean = build_clean_repositories(read_table(spark, root, "repositories"))
    query = run_alert_stream(spark, table_path(root, "repost_sightings"), clean,
                             f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return ALERT_TABLE.compact(spark, f"{work}/table")
