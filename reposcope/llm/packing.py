"""Packing of documents into training windows by the sum-of-squares rule.

Documents arrive one by one.  Whole windows are cut off first; the rest of a
document joins the partially filled window, or opens a new one, for which the
sum of squared counts of windows per fill level grows least.  That keeps all fill levels in
stock, so most rests find a window that they fill exactly.  When the input of
a task ends, its last open windows are merged by cutting pieces, and what is
left becomes windows whose lengths are powers of two, which need no padding.

Tasks pack on their own, so nothing is shuffled; a task run again packs the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.llm import tables
from reposcope.llm.tokens import encode, read_definition, word_codes

WINDOW = 1024
END = b"\0\0\0\0"
FIELDS = (("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
          ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()))


class Packer:
    """Places pieces (doc_id, start, ids, doc_tokens) into windows; finished windows gather in ``done``."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.next_sequence = window, first_sequence
        self.counts = np.zeros(window + 1, dtype=np.int64)  # partially filled windows per fill level
        self.open: list[list[list[tuple]]] = [[] for _ in range(window + 1)]
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // 4
        whole = total - total % self.window
        for start in range(0, whole, self.window):
            self.finish([(doc_id, start, ids[4 * start:4 * (start + self.window)], total)])
        if whole < total:
            self.place((doc_id, whole, ids[4 * whole:], total), total - whole)

    def best_level(self, size: int) -> int:
        """The fill level (0: a new window) whose use adds least to the sum of squared counts."""
        counts, top = self.counts, self.window - size
        change = 2 * (counts[size:self.window + 1] - counts[:top + 1]) + 2
        change[0] -= 1                    # a new window leaves no level
        change[top] = 1 - 2 * counts[top]  # a full window enters none
        change[1:][counts[1:top + 1] == 0] = np.iinfo(np.int64).max
        return int(change.argmin())

    def place(self, piece: tuple, size: int) -> None:
        level = self.best_level(size)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
        pieces.append(piece)
        if level + size == self.window:
            self.finish(pieces)
        else:
            self.open[level + size].append(pieces)
            self.counts[level + size] += 1

    def finish(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.done.append((doc_id, start, len(ids) // 4, ids, total, self.next_sequence, offset))
            offset += len(ids) // 4
        self.next_sequence += 1

    def close(self) -> None:
        """Fill the fullest open windows from the emptiest ones, then cut the rest at powers of two."""
        held = [(level, pieces) for level in range(self.window, 0, -1) for pieces in self.open[level]]
        total = sum(level for level, _ in held)
        full = total // self.window
        spare = [piece for _, pieces in held[full:] for piece in pieces]

        def take(size: int) -> list[tuple]:
            taken = []
            while size:
                doc_id, start, ids, doc_tokens = spare.pop()
                used = min(size, len(ids) // 4)
                taken.append((doc_id, start, ids[:4 * used], doc_tokens))
                if 4 * used < len(ids):
                    spare.append((doc_id, start + used, ids[4 * used:], doc_tokens))
                size -= used
            return taken

        for level, pieces in held[:full]:
            self.finish(pieces + take(self.window - level))
        rest = total % self.window
        for bit in range(rest.bit_length() - 1, -1, -1):
            if rest >> bit & 1:
                self.finish(take(1 << bit))


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack the tokens of every document, each followed by id 0, into windows of ``window`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per piece: its document and place there (start, length,
    doc_tokens), its ids (little-endian, four bytes each), and its window and
    place there (sequence_id, offset).  A null or empty text is the end id
    alone.  Repeated rows are packed each on their own; rows with a null doc_id too.
    """
    definition = read_definition(tokenizer)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes(definition)
        packer = Packer(window, TaskContext.get().partitionId() << 32)

        def finished() -> pa.RecordBatch:
            columns = list(zip(*packer.done)) or [[] for _ in FIELDS]
            packer.done = []
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, FIELDS)],
                                              names=[name for name, _ in FIELDS])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, encode(codes, text.as_py() or "") + END)
                if len(packer.done) >= 5000:
                    yield finished()
        packer.close()
        yield finished()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document went, with a checksum in place of its ids."""
    return pack(docs).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                             "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training windows of all stored documents."""
    return packed_pieces(tables.read(spark, root, "documents"))
