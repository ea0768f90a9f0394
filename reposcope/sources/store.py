"""Parquet table sink.

A table is written once to a folder that does not exist yet and then read
back, which also cuts the lineage of the plan that produced it.  Jobs that
update a table write a new version to a new folder rather than deleting the
old one, so a failed run never leaves a half-deleted table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet to the new folder ``path`` and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if not partition_by:
        reader = reader.schema(df.schema)
    return reader.parquet(path)
