"""Stored tables that take in batches and are folded now and then.

Plain parquet folders have no MERGE, so a job that keeps a table up to date
only adds each batch's rows as a new folder: what it writes depends on the
batch, not on the table.  Readers fold the rows of all folders.  ``compact``
is the separate step that folds them once, into a base folder that later
reads start from; run it whenever enough batches have come together.

A folder counts once its marker file exists, which is written last, so a
failed batch or compaction is never seen.  No job deletes a folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reposcope.sources.store import write_table

COMMIT_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file glob."""
    if is_dir(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


@dataclass(frozen=True)
class BatchTable:
    """How one table is kept.

    ``schema``: columns of a batch's rows, as DDL.  ``fold``: reduces the
    rows of all batches to one per key; it must give the same result when a
    batch is added twice, and when it is applied to its own result.
    ``view``: the table that readers want, from the folded rows.
    """

    schema: str
    fold: Callable[[DataFrame], DataFrame]
    view: Callable[[DataFrame], DataFrame]

    def folders(self, spark: SparkSession, root: str) -> tuple[str | None, list[str], list[str]]:
        """(the base that holds most batches or None, names of the batches in it, folders of all other batches).

        A base names its batches, so one that was added or committed while a
        compaction ran, or by another writer, is never taken for part of it.
        """
        fs, hpath = _fs(spark, root)
        bases, batches = [(0, "", [])], {}
        for status in fs.listStatus(hpath) if fs.exists(hpath) else []:
            name, folder = status.getPath().getName(), status.getPath().toString()
            if not exists(spark, f"{folder}/{COMMIT_MARKER}"):
                continue
            if name.startswith("batch-"):
                batches[name] = folder
            elif name.startswith("base-"):
                held = _read_text(spark, f"{folder}/{COMMIT_MARKER}").split()
                bases.append((len(held), folder, held))
        _, base, held = max(bases)
        return base or None, held, [batches[name] for name in sorted(batches.keys() - set(held))]

    def add(self, spark: SparkSession, root: str, rows: DataFrame) -> str:
        """Add a batch's rows; returns the new folder, whose size depends on the batch alone."""
        return self._write(spark, f"{root}/batch", [("rows", lambda _: rows)])

    def rows(self, spark: SparkSession, root: str) -> DataFrame:
        """One row per key, folded from the base and the batches after it."""
        base, _, newer = self.folders(spark, root)
        return self._folded(spark, base, newer)

    def _folded(self, spark: SparkSession, base: str | None, newer: list[str]) -> DataFrame:
        folders = ([base] if base else []) + newer
        if not folders:
            return self.fold(spark.createDataFrame([], self.schema))
        return self.fold(spark.read.schema(self.schema).parquet(*[f"{folder}/rows" for folder in folders]))

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """The table as of the last batch; read as stored when no batch came after the last compaction."""
        base, _, newer = self.folders(spark, root)
        if base and not newer:
            return spark.read.parquet(f"{base}/view")
        return self.view(self.rows(spark, root))

    def compact(self, spark: SparkSession, root: str) -> DataFrame:
        """Fold all batches into a new base and store the table itself beside it; returns the table."""
        base, held, newer = self.folders(spark, root)
        if newer or not base:
            folded = self._folded(spark, base, newer)
            names = [*held, *(folder.rpartition("/")[2] for folder in newer)]
            self._write(spark, f"{root}/base", [("rows", lambda _: folded), ("view", self.view)], "\n".join(names))
        return self.read(spark, root)

    def _write(self, spark: SparkSession, name: str, tables: list, note: str = "") -> str:
        folder, stored = f"{name}-{uuid.uuid4().hex[:12]}", None
        for table, build in tables:
            stored = write_table(build(stored), f"{folder}/{table}")
        fs, marker = _fs(spark, f"{folder}/{COMMIT_MARKER}")
        stream = fs.create(marker, True)
        stream.writeBytes(note)
        stream.close()
        return folder
