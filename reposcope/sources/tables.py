"""Declared schemas of the input tables and their readers.

Reading with a declared schema skips inference, fixes the types the jobs
rely on and lets Spark prune columns and push filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

REPOSITORIES = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", NTZ),
    T.StructField("license", T.StringType()),
    T.StructField("notice", T.StringType()),
])

FILE_VERSIONS = T.StructType([
    T.StructField("version_id", T.LongType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("change", T.StringType()),
    T.StructField("old_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content_sha256", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("committed_at", NTZ),
    T.StructField("observed_at", NTZ),
    T.StructField("message", T.StringType()),
    T.StructField("mirror", T.StringType()),
])

FILE_TEXTS = T.StructType([
    T.StructField("content_sha256", T.StringType()),
    T.StructField("fetched_at", NTZ),
    T.StructField("byte_length", T.LongType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("body", T.StringType()),
])

REPOST_SIGHTINGS = T.StructType([
    T.StructField("sighting_id", T.LongType()),
    T.StructField("seen_at", NTZ),
    T.StructField("url", T.StringType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("content_sha256", T.StringType()),
    T.StructField("excerpt", T.StringType()),
    T.StructField("credit", T.StringType()),
    T.StructField("lang", T.StringType()),
])

REPOST_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", NTZ),
    T.StructField("content_sha256", T.StringType()),
    T.StructField("byte_length", T.LongType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "repositories": REPOSITORIES,
    "file_versions": FILE_VERSIONS,
    "file_texts": FILE_TEXTS,
    "repost_sightings": REPOST_SIGHTINGS,
    "repost_pages": REPOST_PAGES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_raw(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table stored at an explicit path with the declared schema of ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)
