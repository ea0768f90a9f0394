"""Inputs of the training-data operators and tables kept while a job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reposcope.session import fresh_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new shared folder and read back.

    This cuts the lineage: a lost executor costs its running tasks only, and
    later jobs read the rows instead of computing them again.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
