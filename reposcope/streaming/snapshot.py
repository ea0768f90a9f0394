"""File snapshot kept current from change records read as a stream.

Each micro-batch is added to the snapshot store exactly as the batch upsert
does (``reposcope.plans.upsert``), so it writes only its own changes.  The
stream's checkpoint records which input files were consumed.  A restart
resumes from it, and a replayed batch changes nothing, because folding keeps
one record per change.  No watermark is set, so records arriving years after
their commit are never dropped.  A stream that keeps running leaves the
folding to a separate job that calls ``SNAPSHOT_TABLE.compact``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reposcope.plans.upsert import SNAPSHOT_TABLE, merge_batch
from reposcope.session import fresh_dir
from reposcope.sources.batches import stream_path
from reposcope.sources.tables import FILE_VERSIONS, table_path


def run_snapshot_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from ``source`` (a folder of record files, or one file).

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps running.  Returns the started query.
    """
    reader = spark.readStream.schema(FILE_VERSIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(stream_path(spark, source))

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            merge_batch(batch.sparkSession, store, batch)

    writer = (records.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_file_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot table after streaming all of ``file_versions`` under ``root``."""
    work = fresh_dir(spark, "stream_file_snapshot")
    query = run_snapshot_stream(spark, table_path(root, "file_versions"), f"{work}/store",
                                f"{work}/checkpoint")
    query.awaitTermination()
    return SNAPSHOT_TABLE.compact(spark, f"{work}/store")
