"""Windows of neighbouring bytes in whole texts, as numbers, and how often each occurs.

A window's number holds its bytes themselves (UTF-8, in base 256), so different
characters of any script stay different and no two windows share a number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reposcope.llm import words
from reposcope.llm.tokens import forget_words

SYMBOLS = 256
HELD = 4_000_000  # windows a task holds before it merges them into its counts


def utf8(text: str | None) -> np.ndarray:
    """The bytes of a text; null counts as empty."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def numbered(data: np.ndarray, before: int, after: int) -> np.ndarray:
    """One number per byte: it with the bytes ``before`` and ``after`` it; texts lie between newlines."""
    padded = np.full(len(data) + before + after, ord("\n"), dtype=np.int64)
    padded[before:before + len(data)] = data
    numbers = padded[:len(data)].copy()
    for step in range(1, before + after + 1):
        numbers <<= 8
        numbers |= padded[step:step + len(data)]
    return numbers


def _merged(known: np.ndarray, totals: np.ndarray, pending: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    new, counts = np.unique(np.concatenate([*pending, np.empty(0, dtype=np.int64)]), return_counts=True)
    both, where = np.unique(np.concatenate([known, new]), return_inverse=True)
    return both, np.bincount(where, np.concatenate([totals, counts]), len(both)).astype(np.int64)


def count(docs: DataFrame, windows: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """number and n: how often each of the numbers that ``windows`` gives for a text's bytes occurs in all texts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        known, totals = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        pending, held = [], 0
        for batch in batches:
            for data in words.utf8(batch.column(0)):
                pending.append(windows(data))
                held += len(data)
                if held > HELD:
                    known, totals = _merged(known, totals, pending)
                    pending, held = [], 0
        known, totals = _merged(known, totals, pending)
        for start in range(0, len(known), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(known[start:start + 100_000]), pa.array(totals[start:start + 100_000])],
                                             names=["number", "n"])

    parts = docs.select(F.col("text").cast("string")).mapInArrow(rows, "number long, n long")
    return parts.groupBy("number").agg(F.sum("n").alias("n"))
