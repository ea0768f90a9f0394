"""Fixity audit of web archives with Merkle trees.

Each archive is an ordered run of records at byte offsets.  Records are hashed
where they lie; a leaf range covers ``RANGE`` bytes of offsets and hashes its records in
order, and every node above hashes ``FANOUT`` ranges.  Two replicas with equal
roots are equal.  Where roots differ, only children of differing nodes are compared,
level by level, down to the records of the differing ranges.  Those are matched by their record id, so records that only
moved, because one before them was lost or changed its length, are not reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reposcope.llm import tables

RANGE, FANOUT = 1 << 18, 16
KEY = ["archive", "node"]
HEAD = 4096  # bytes of a record that are searched for its id


def warc_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Pages as WARC resource records: archive, offset, page_id and record (its bytes).

    ``pages`` needs page_id, url and html; null counts as empty, other columns are ignored.
    ``date`` is when the pages were captured.
    Each task writes one archive, so offsets run on without a shuffle.  The records are stored
    once; later jobs see the same archives.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            records, offsets = [], []
            for page_id, url, html in zip(*(column.to_pylist() for column in batch.columns)):
                body = (html or "").encode("utf-8", "surrogatepass")
                head = (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{page_id}>\r\nWARC-Date: {date}\r\n"
                        f"WARC-Target-URI: {url or ''}\r\nContent-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n")
                records.append(head.encode("utf-8", "surrogatepass") + body + b"\r\n\r\n")
                offsets.append(offset)
                offset += len(records[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([archive] * len(offsets), pa.int64()), pa.array(offsets, pa.int64()),
                 batch.column(0), pa.array(records, pa.binary())], names=["archive", "offset", "page_id", "record"])

    return tables.kept(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                                    F.col("html").cast("string"))
                       .mapInArrow(rows, "archive long, offset long, page_id long, record binary"), "archives")


def _joined(order: str, digest: str) -> Column:
    """Hash of the hashes below a node, in order and with their places."""
    below = F.array_sort(F.collect_list(F.struct(F.col(order).alias("place"), F.col(digest).alias("digest"))))
    parts = F.transform(below, lambda b: F.concat_ws(":", b["place"].cast("string"), b["digest"]))
    return F.sha2(F.concat_ws("|", parts), 256)


def merkle_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the trees of all archives: first the hashed records, last one root per archive.

    ``records`` needs archive, offset and record; other columns are ignored.  A
    null record is an empty one.  Repeated records count each time.
    The last level is the root for every archive, since its range covers the largest offset.
    """
    head = F.decode(F.substring("record", F.lit(1), F.lit(HEAD)), "ISO-8859-1")
    hashed = tables.kept(records.select(
        "archive", "offset", F.coalesce(
            F.nullif(F.regexp_extract(head, "WARC-Record-ID: *<([^>]*)>", 1), F.lit("")),
            F.concat(F.lit("at "), "offset")).alias("record_id"),  # a record without an id is known by its place
        F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest")), "record-hashes")
    end = hashed.agg(F.max("offset")).first()[0] or 0
    place = F.floor(F.col("offset") / RANGE).cast("long")
    levels = [hashed, tables.kept(hashed.groupBy("archive", place.alias("node")).agg(
        _joined("offset", "digest").alias("digest")), "merkle-level")]
    width = end // RANGE + 1
    while width > 1:
        parent = F.floor(F.col("node") / FANOUT).cast("long")
        levels.append(tables.kept(levels[-1].groupBy("archive", parent.alias("parent")).agg(
            _joined("node", "digest").alias("digest")).withColumnRenamed("parent", "node"), "merkle-level"))
        width = -(-width // FANOUT)
    return levels


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that only one side has."""
    both = a.select(*keys, F.col("digest").alias("a")).join(b.select(*keys, F.col("digest").alias("b")), keys, "full")
    return both.where(~F.col("a").eqNullSafe(F.col("b")))


def _paired(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Records of both sides as structs ``a`` and ``b``, side by side where ``keys`` agree; repeats pair up in order."""
    copies = Window.partitionBy(*keys).orderBy("offset", "digest")
    sides = [side.select(*keys, F.row_number().over(copies).alias("copy"),
                         F.struct("archive", "offset", "record_id", "digest").alias(name))
             for side, name in ((a, "a"), (b, "b"))]
    return sides[0].join(sides[1], [*keys, "copy"], "full").select("a", "b")


def _sides(pairs: DataFrame) -> list[DataFrame]:
    """The records of each side of ``_paired``."""
    return [pairs.where(f"{name} is not null").select(f"{name}.*") for name in ("a", "b")]


def audit(original: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """Records in which two trees differ: archive, offset and state (damaged, missing or extra in the replica).

    Empty archives have no root and equal each other.  If the trees differ in
    height, the lower one lacks whole ranges and its top level counts as unequal.
    The offset is that of the original, or of the replica for extra records.  Of equal
    copies of a record, as many are missing or extra as the numbers differ by.
    """
    height = min(len(original), len(replica)) - 1
    suspects = _differing(original[height], replica[height], KEY).select(*KEY)
    for level in range(height - 1, 0, -1):
        below = [tree[level].withColumn("parent", F.floor(F.col("node") / FANOUT).cast("long"))
                 .join(suspects.select("archive", F.col("node").alias("parent")), ["archive", "parent"], "left_semi")
                 for tree in (original, replica)]
        suspects = tables.kept(_differing(*below, KEY).select(*KEY), "merkle-suspects")
    a, b = (tree[0].withColumn("node", F.floor(F.col("offset") / RANGE).cast("long")).join(suspects, KEY, "left_semi")
            for tree in (original, replica))
    # Equal records go first, wherever they lie; then different ones with the same id; then those at the same place.
    left = tables.kept(_paired(a, b, ["archive", "record_id", "digest"]).where("a is null or b is null"), "merkle-records")
    left = tables.kept(_paired(*_sides(left), ["archive", "record_id"]), "merkle-records")
    single = left.where("a is null or b is null")
    found = left.where("a is not null and b is not null").unionByName(_paired(*_sides(single), ["archive", "offset"]))
    state = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("damaged")
    return found.select(F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce("a.offset", "b.offset").alias("offset"),
                        state.alias("state"))
