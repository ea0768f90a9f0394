"""Spelling variants of words, found through pivotal bigrams.

Two words at distance one differ by one inserted, deleted or replaced letter.
Such an edit cannot touch two disjoint bigrams of a word, so of two chosen
ones, its pivots, one always survives.  All bigrams stand in one order, rare
ones first.  A word's prefix holds its three first ones in that order, which
always include two disjoint ones, and the pivots are chosen from it.
Of two near words, take the one whose prefix ends first: its surviving pivot
is in the other's prefix.  So only pivots are looked up, and only among prefixes.

Places are fixed too.  If the edit lies before the right pivot, both words agree from there to the end;
if not, they agree from the start to the left pivot.  So a lookup key
is the left pivot with everything before it, or the right one with everything after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reposcope.llm import tables

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LENGTH, MIN_COUNT, MIN_RATIO = 6, 5, 5
# Bigram frequencies are kept per hash bucket, so their table has a fixed size.
BUCKETS = 1 << 16
PREFIX = 3


def text_words(docs: DataFrame) -> DataFrame:
    """doc_id and word: every run of Latin letters of every text, with A-Z in lower case. Null texts have none."""
    runs = F.split("text", "[^A-Za-zÀ-ÿ]+")
    found = docs.select("doc_id", F.explode(runs).alias("word")).where("word != ''")
    plain = F.octet_length("word") == F.char_length("word")
    return found.select("doc_id", F.when(plain, F.lower("word")).otherwise(
        F.translate("word", CAPITALS, CAPITALS.lower())).alias("word"))


def _buckets(word: str) -> np.ndarray:
    """The frequency bucket of each bigram of a word."""
    codes = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)
    return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)) >> np.uint32(16)


def _bigram_frequencies(words: DataFrame) -> np.ndarray:
    """How many bigrams of all words fall into each bucket."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for frame in frames:
            if len(frame):
                total += np.bincount(np.concatenate([_buckets(word) for word in frame["word"]]), minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    table = np.zeros(BUCKETS, dtype=np.int64)
    counts = words.select("word").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in counts.collect():  # at most BUCKETS rows
        table[bucket] = n
    return table


def prefix_and_pivots(word: str, frequencies: np.ndarray, total: int) -> tuple[list[tuple[int, str, int]], int, int]:
    """The prefix of a word as (frequency, bigram, place), by place, and the places of its left and right pivot.

    The pivots are the two disjoint bigrams of the prefix whose lookup keys are
    rarest, judging a key by the frequencies of the bigrams in it.
    """
    counts = frequencies[_buckets(word)]
    grams = [(n, word[place:place + 2], place) for place, n in enumerate(counts.tolist())]
    # Bigrams equal to the last one belong to the prefix wherever they stand.
    last = sorted(grams)[PREFIX - 1][:2]
    prefix = [gram for gram in grams if gram[:2] <= last]
    shares = np.log(counts / total)
    before, after = np.exp(np.cumsum(shares)).tolist(), np.exp(np.cumsum(shares[::-1])[::-1]).tolist()
    # Dynamic programming: each right pivot goes with the best left one that ends before it.
    best, left, ended = None, None, 0
    for _, _, place in prefix:
        while prefix[ended][2] <= place - 2:
            option = prefix[ended][2]
            left = option if left is None or before[option] < before[left] else left
            ended += 1
        if left is not None and (best is None or before[left] + after[place] < best[0]):
            best = (before[left] + after[place], left, place)
    return prefix, best[1], best[2]


def _postings(words: DataFrame) -> DataFrame:
    """Two rows per prefix bigram: the bigram with all text before it, and with all text after it."""
    frequencies = _bigram_frequencies(words)
    total = max(int(frequencies.sum()), 1)

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for word, n in zip(frame["word"], frame["n"]):
                prefix, left, right = prefix_and_pivots(word, frequencies, total)
                last_n, last_gram, _ = max(prefix)
                for _, _, place in prefix:
                    out.append(("<" + word[:place + 2], word, n, last_n, last_gram, place == left))
                    out.append((">" + word[place:], word, n, last_n, last_gram, place == right))
            yield pd.DataFrame(out, columns=["key", "word", "n", "last_n", "last_gram", "pivot"])

    return words.mapInPandas(rows, "key string, word string, n long, last_n long, last_gram string, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of words at distance one: word, n, near, near_n.

    ``words`` has distinct ``word`` of at least four letters, with ``n``.
    """
    postings = tables.kept(_postings(words), "bigram-postings").withColumn("size", F.char_length("word"))
    a = postings.where("pivot").select(
        "key", F.explode(F.expr("sequence(size - 1, size + 1)")).alias("size"), F.col("word").alias("a"),
        F.col("n").alias("a_n"), F.struct("last_n", "last_gram").alias("a_last"))
    b = postings.select(F.col("key").alias("b_key"), F.col("size").alias("b_size"), F.col("word").alias("b"),
                        F.col("n").alias("b_n"), F.struct("last_n", "last_gram").alias("b_last"))
    near = ((F.col("key") == F.col("b_key")) & (F.col("size") == F.col("b_size")) & (F.col("a") != F.col("b"))
            & (F.col("a_last") <= F.col("b_last")) & (F.levenshtein("a", "b", 1) == 1))
    found = a.join(b, near)
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"),
                                      F.col("b_n").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"),
                                      F.col("a_n").alias("near_n"))))
    return found.select(both.alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where the chain of forms ends that starts at each word.

    Every round doubles the length of the chain followed.  A form is several times as
    frequent as its word, so chains are short and a few rounds do.
    """
    roots = tables.kept(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = tables.kept(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if stepped.where("moved").isEmpty():
            return stepped.select("word", "root")
        roots = stepped.select("word", "root")


def spelling_groups(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                    min_ratio: int = MIN_RATIO) -> DataFrame:
    """Group the spellings of words under their most frequent form.

    ``words`` has a column ``word`` with one row per occurrence; other columns are ignored, and so are
    null words and words under ``min_length`` (at least 4) letters or ``min_count`` occurrences.
    Returns one row per other word: ``form`` is the most frequent word at
    distance one (the first in code point order among equals) if it is
    at least ``min_ratio`` times as frequent, else null; ``root`` is where following forms ends
    (the word itself if it has none); ``n`` and ``form_n`` are occurrences; ``n_near`` counts the words at distance one.
    """
    if min_length <= PREFIX or min_ratio < 2:
        raise ValueError("words need four letters or more, and forms twice the occurrences or more")
    counted = tables.kept(words.where(F.char_length("word") >= min_length).groupBy("word")
                          .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "word-counts")
    near = near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    frequent = -F.col("best.order") >= min_ratio * F.col("n")
    found = tables.kept(counted.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.order")).alias("form_n")), "spelling-forms")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
