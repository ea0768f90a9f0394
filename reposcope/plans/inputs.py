"""Shared inputs of the plans: the clean change log and the clean catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reposcope.operators.changes import change_log
from reposcope.sources import read_table


def changes(spark: SparkSession, root: str, payload: list[str] | None = None) -> DataFrame:
    """Deduplicated change log of the ``file_versions`` table under ``root``.

    ``payload`` names the record fields the query needs (default: all), so
    the scan reads only those columns.
    """
    return change_log(read_table(spark, root, "file_versions"), payload)
