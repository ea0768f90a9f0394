"""Token counts of whole texts for a sentencepiece byte-pair model, without making the tokens.

The words of many texts lie end to end in one array of symbols.  Each round
finds the best-ranked pair of neighbours in every word and merges all those
pairs at once; words without a pair left drop out.  What survives is counted.
A word is merged once per task, however often it occurs.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.llm import tables

BLANK = "▁"  # how the model writes a blank
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
START = re.compile(f"(?<=[^{BLANK}])(?={BLANK})")  # where one word ends and the next one starts
LIMIT = 4096
# Words longer than this merge one pair at a time, since every round passes over the whole array.
LONG = 512
PART = 1_000_000  # characters whose words are held at a time
MOST = 200_000    # words whose counts a task remembers
NONE = np.iinfo(np.int32).max


@dataclass
class Merges:
    """What a model merges.  Symbols are its pieces, then characters without a piece of their own."""

    letters: np.ndarray  # the symbol of each code point
    tokens: np.ndarray   # how many tokens a symbol that survives counts
    pairs: np.ndarray    # left symbol * 2**32 + right symbol, ascending
    merged: np.ndarray   # the symbol each pair becomes
    ranks: np.ndarray    # the rank of each pair; the lowest merges first
    cut_at_blanks: bool  # whether no piece goes on over the start of a word

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NONE`` for pairs that do not merge) and place of each pair."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NONE), at


def read_merges(processor) -> Merges:
    """The merges of a sentencepiece model: every split of a piece into two symbols, ranked by the piece's score."""
    size = processor.get_piece_size()
    scores = {processor.id_to_piece(i): processor.get_score(i) for i in range(size)
              if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))}
    symbols = {piece: i for i, piece in enumerate(scores)}
    inner = sorted({letter for piece in scores for letter in piece} - symbols.keys())
    # Other characters never merge, so those of equal length in bytes share a symbol.
    strange = len(symbols) + len(inner)
    letters = np.full(0x110000, strange + 3, dtype=np.int32)
    letters[:0x10000], letters[:0x800], letters[:0x80] = strange + 2, strange + 1, strange
    tokens = np.ones(strange + 4, dtype=np.int64)
    tokens[strange:] = [1, 2, 3, 4]
    for letter in inner:
        symbols[letter] = len(symbols)
        tokens[symbols[letter]] = len(letter.encode())
    for piece, symbol in symbols.items():
        if len(piece) == 1:
            letters[ord(piece)] = symbol
    rank = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
    found = sorted((symbols[piece[:cut]] << 32 | symbols[piece[cut:]], symbols[piece], rank[score])
                   for piece, score in scores.items() for cut in range(1, len(piece))
                   if piece[:cut] in symbols and piece[cut:] in symbols)
    pairs, merged, ranks = (np.array(column) for column in zip(*found or [(-1, 0, NONE)]))
    return Merges(letters, tokens, pairs, merged.astype(np.int32), ranks.astype(np.int32),
                  not any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in scores))


def _merge_one_by_one(merges: Merges, symbols: np.ndarray) -> np.ndarray:
    """The surviving symbols of one long word; a heap holds the ranks, so time grows with n log n."""
    held = symbols.tolist()
    before, after = list(range(-1, len(held) - 1)), [*range(1, len(held)), -1]

    @functools.cache
    def pair(left: int, right: int) -> tuple[int, int]:
        rank, place = merges.find(np.array([left]), np.array([right]))
        return int(rank[0]), int(merges.merged[place[0]])

    heap = []

    def offer(at: int, other: int) -> None:
        if at >= 0 and other >= 0 and pair(held[at], held[other])[0] < NONE:
            heapq.heappush(heap, (pair(held[at], held[other])[0], at, held[at], held[other]))

    for at in range(len(held) - 1):
        offer(at, at + 1)
    while heap:
        _, at, left, right = heapq.heappop(heap)
        other = after[at]
        if held[at] != left or other < 0 or held[other] != right:
            continue  # one of the two has merged since
        held[at], held[other] = pair(left, right)[1], -1
        after[at] = after[other]
        if after[at] >= 0:
            before[after[at]] = at
        offer(before[at], at)
        offer(at, after[at])
    return np.array([symbol for symbol in held if symbol >= 0])


def count_surviving(merges: Merges, words: list[str]) -> np.ndarray:
    """Tokens of each word (none may be empty)."""
    counts = np.zeros(len(words), dtype=np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    symbols, sizes = merges.letters[codes], np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    owners = np.repeat(np.arange(len(words)), sizes)
    ends = np.cumsum(sizes)
    for word in np.flatnonzero(sizes > LONG):
        counts[word] = merges.tokens[_merge_one_by_one(merges, symbols[ends[word] - sizes[word]:ends[word]])].sum()
    short = (sizes <= LONG)[owners]
    symbols, owners = symbols[short], owners[short]
    ranks = np.full(len(symbols), NONE, dtype=np.int32)
    inside = np.flatnonzero(owners[1:] == owners[:-1])
    ranks[inside], _ = merges.find(symbols[inside], symbols[inside + 1])
    while len(symbols):
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(owners)))
        done = best == NONE
        np.add.at(counts, owners[done], merges.tokens[symbols[done]])
        places = np.flatnonzero((ranks == best) & ~done)
        at = places[np.diff(owners[places], prepend=-1) > 0]  # the leftmost best pair of each word
        _, pair = merges.find(symbols[at], symbols[at + 1])
        symbols[at] = merges.merged[pair]
        keep = ~done
        keep[at + 1] = False
        at = (np.cumsum(keep) - 1)[at]
        symbols, owners, ranks = symbols[keep], owners[keep], ranks[keep]
        changed = np.concatenate([at, at[at > 0] - 1])
        follows = changed[changed + 1 < len(owners)]
        ranks[changed] = NONE
        follows = follows[owners[follows] == owners[follows + 1]]
        ranks[follows], _ = merges.find(symbols[follows], symbols[follows + 1])
    return counts


class Counter:
    """Counts the tokens of texts and remembers those of their words."""

    def __init__(self, model: bytes, merges: Merges):
        from sentencepiece import SentencePieceProcessor
        self.processor, self.merges = SentencePieceProcessor(model_proto=model), merges
        self.known: dict[str, int] = {}

    def parts(self, text: str) -> Iterator[tuple[int, list[str]]]:
        """The words of a text, those of about ``PART`` characters at a time, with their characters."""
        text = self.processor.normalize(text)
        if not self.merges.cut_at_blanks:
            yield len(text), [text] if text else []
            return
        start = 0
        while start < len(text):
            border = START.search(text, start + PART)
            end = border.start() if border else len(text)
            yield end - start, WORD.findall(text[start:end])
            start = end

    def count(self, texts: list[str]) -> list[int]:
        totals, waiting, held = [0] * len(texts), [], 0
        for row, text in enumerate(texts):
            for size, words in self.parts(text):
                waiting.append((row, words))
                held += size
                if held >= PART:
                    self.settle(waiting, totals)
                    waiting, held = [], 0
        self.settle(waiting, totals)
        return totals

    def settle(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        """Merge the new words of all waiting texts together, then add up the counts of each text."""
        if len(self.known) > MOST:
            self.known.clear()
        new = list({word for _, words in waiting for word in words} - self.known.keys())
        self.known.update(zip(new, count_surviving(self.merges, new).tolist()))
        for row, words in waiting:
            totals[row] += sum(map(self.known.__getitem__, words))


def count_tokens(docs: DataFrame, model: str, limit: int = LIMIT) -> DataFrame:
    """Size of every text in the tokens of the sentencepiece model stored at ``model``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: doc_id, n_bytes (UTF-8), n_tokens (no begin or end
    token) and over_limit (more than ``limit`` tokens).  Null and
    empty texts have none.  The counts are those of the sentencepiece library.
    """
    from sentencepiece import SentencePieceProcessor
    with open(model, "rb") as file:
        definition = file.read()
    # The size of a vocabulary, which does not grow with the documents.
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, read_merges(SentencePieceProcessor(model_proto=definition))))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(*shared.value)
        for batch in batches:
            counts = counter.count([text or "" for text in batch.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        F.col("text").cast("string"))
    return sized.mapInArrow(rows, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def default_model() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The token counts of all stored documents."""
    return count_tokens(tables.read(spark, root, "documents"), default_model())
