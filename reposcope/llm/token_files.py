"""Compact files of token ids: patched frame-of-reference blocks.

Ids are stored in blocks.  A block subtracts its smallest id and packs the
differences at the bit width that fits most of them; the few larger ones
follow as exceptions, by position and value.  The block starts are indexed, so any
range of ids is read by decoding only its blocks.

Layout of a segment, little-endian: number of ids (u4), number of blocks (u4), start of each
block in bytes (u4 each), blocks.  A block: smallest id (u4), width in bits
(u1), number of exceptions (u2), packed differences, positions (u2 each) and
differences (u4 each) of the exceptions.

Segments are rows of a Parquet table, beside the documents they hold.  So Spark
commits them task by task and they can live in any store that Spark reads.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.llm import tables
from reposcope.llm.tokens import encode, read_definition, word_codes

BLOCK = 2048
PACKED_PERCENT = 95
# A segment ends with the document that reaches this many ids.
SEGMENT = 1_000_000
END = b"\0\0\0\0"
HEAD = "<IBH"


def _encode_block(ids: np.ndarray) -> bytes:
    low = int(ids.min())
    rest = ids - np.uint32(low)
    width = int(np.percentile(rest, PACKED_PERCENT, method="higher")).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, dtype=np.int64)
    raised = rest[over].astype("<u4")
    wide = np.ascontiguousarray(rest.astype("<u4")).view(np.uint8).reshape(-1, 4)
    bits = np.unpackbits(wide, axis=1, bitorder="little")[:, :width]
    return b"".join([struct.pack(HEAD, low, width, len(over)), np.packbits(bits, bitorder="little").tobytes(),
                     over.astype("<u2").tobytes(), raised.tobytes()])


def _decode_block(data: bytes, at: int, count: int) -> np.ndarray:
    low, width, exceptions = struct.unpack_from(HEAD, data, at)
    at += struct.calcsize(HEAD)
    size = (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width, bitorder="little")
    wide = np.zeros((count, 32), dtype=np.uint8)
    wide[:, :width] = bits.reshape(count, width)
    rest = np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()
    at += size
    places = np.frombuffer(data, "<u2", exceptions, at)
    rest[places] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return rest + np.uint32(low)


def encode_segment(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """The stored form of a run of ids (any unsigned 32-bit numbers; ``block`` is at most 65,536)."""
    blocks = [_encode_block(ids[start:start + block]) for start in range(0, len(ids), block)]
    starts = 8 + 4 * len(blocks) + np.cumsum([0, *map(len, blocks)])[:-1]
    return struct.pack("<II", len(ids), len(blocks)) + starts.astype("<u4").tobytes() + b"".join(blocks)


def decode_range(data: bytes, start: int = 0, end: int | None = None, block: int = BLOCK) -> np.ndarray:
    """Ids ``start`` to ``end`` of a segment; only the blocks that hold them are decoded."""
    total, count = struct.unpack_from("<II", data)
    end = total if end is None else min(end, total)
    if start >= end:
        return np.empty(0, dtype=np.uint32)
    starts = np.frombuffer(data, "<u4", count, 8)
    first, last = start // block, (end - 1) // block
    parts = [_decode_block(data, int(starts[k]), min(block, total - k * block)) for k in range(first, last + 1)]
    return np.concatenate(parts)[start - first * block:end - first * block]


def write_tokens(docs: DataFrame, tokenizer: str | None = None, segment: int = SEGMENT) -> DataFrame:
    """Write the ids of all documents, each followed by id 0, in ascending doc_id order; returns the stored table.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text is the end id alone.  A null doc_id comes first; rows that repeat a
    doc_id follow each other in the order of their texts.

    Columns: part and number (place in the order), before (ids of earlier
    segments of the part), documents (doc_id and n_tokens each), data.
    """
    definition = read_definition(tokenizer)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part = word_codes(definition), TaskContext.get().partitionId()
        held, documents, size, before, number = [], [], 0, 0, 0

        def stored() -> pa.RecordBatch:
            data = encode_segment(np.frombuffer(b"".join(held), dtype="<u4"))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "number": number, "before": before, "n_tokens": size, "documents": documents,
                  "data": data}], schema=SEGMENT_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(codes, text.as_py() or "") + END
                held.append(ids)
                documents.append({"doc_id": doc_id, "n_tokens": len(ids) // 4})
                size += len(ids) // 4
                if size >= segment:
                    yield stored()
                    held, documents, size, before, number = [], [], 0, before + size, number + 1
        if documents:
            yield stored()

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return tables.kept(ordered.mapInArrow(
        rows, "part long, number long, before long, n_tokens long, "
              "documents array<struct<doc_id: long, n_tokens: long>>, data binary"), "token-files")


SEGMENT_SCHEMA = pa.schema([
    ("part", pa.int64()), ("number", pa.int64()), ("before", pa.int64()), ("n_tokens", pa.int64()),
    ("documents", pa.list_(pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())]))), ("data", pa.binary())])


def read_tokens(stored: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of every document in token files."""
    # One row per written part, so these totals are as few as the tasks that wrote them.
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    starts, total = {}, 0
    for row in sorted(totals, key=lambda row: row["part"]):
        starts[row["part"]] = total
        total += row["n"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, documents, data = (batch.column(c)[row].as_py() for c in range(4))
                ids = decode_range(data).astype("<u4").tobytes()
                lengths = np.array([d["n_tokens"] for d in documents], dtype=np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d["doc_id"] for d in documents], pa.int64()),
                     pa.array(starts[part] + before + ends - lengths), pa.array(lengths),
                     pa.array([ids[4 * (end - n):4 * end] for end, n in zip(ends.tolist(), lengths.tolist())],
                              pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return stored.select("part", "before", "documents", "data").mapInArrow(
        rows, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every stored document's ids, read back from token files."""
    stored = write_tokens(tables.read(spark, root, "documents"))
    return read_tokens(stored).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
