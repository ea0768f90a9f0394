"""Quality rules: repetition counts and perplexity bands of an n-gram model.

Spark counts the n-grams of all texts.  From those counts a modified
Kneser-Ney model is fitted and stored as sorted arrays of n-grams, with
the log-probabilities beside them.  One model serves all languages, since the
preceding symbols show which is meant; so a text that quotes another
language is not taken for noise.  Each language has its own band, though.
The symbols are the bytes of the texts in UTF-8: every character of every
script counts as itself, no text has an unknown symbol, and the model grows
only with the number of different runs of ``ORDER`` bytes, far slower than the corpus.

A text's log-perplexity is its negative log-probability per letter, so runs of
easily predicted symbols do not lower it.  A text is rejected if that lies outside
its language's band: far above are tables, shouting and noise, far below are loops.
A text without any letter has no such measure and is rejected: it is numbers or signs only.
The band is the median plus or minus ``BAND`` quartile distances over all texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.llm import byte_windows, tables, words
from reposcope.llm.byte_windows import SYMBOLS

ORDER = 4
BAND = 6.0
# The first bytes of letters: a-z, A-Z and of characters from U+00C0 on.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(0xC3, 256)]] = True
MARKED = np.zeros(256, dtype=bool)
MARKED[list(b"#*$%&|<>")] = True

MIN_WORDS, WINDOW, MAX_REPEATED_PERCENT = 20, 8, 30


def grams_of(data: np.ndarray) -> np.ndarray:
    """One number per byte: the n-gram that ends with it, in base ``SYMBOLS``."""
    return byte_windows.numbered(data, ORDER - 1, 0)


def ngrams(text: str) -> np.ndarray:
    """The n-grams of a text's bytes, one for each; a text begins after newlines."""
    return grams_of(byte_windows.utf8(text))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """The discounts for counts of 0, 1, 2 and 3 or more."""
    n1, n2, n3, n4 = (max(int((counts == k).sum()), 1) for k in (1, 2, 3, 4))
    ratio = n1 / (n1 + 2 * n2)
    found = [1 - 2 * ratio * n2 / n1, 2 - 3 * ratio * n3 / n2, 3 - 4 * ratio * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))])


def fit_kneser_ney(grams: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For each order from 1 up: sorted n-grams, their log-probabilities, sorted contexts, log back-off weights.

    The highest order uses counts, the lower ones the number of distinct
    symbols seen before an n-gram.
    """
    levels = []
    for order in range(ORDER, 0, -1):
        levels.append((order, grams, counts))
        grams, counts = np.unique(grams % SYMBOLS ** (order - 1), return_counts=True)
    fitted: list[tuple[np.ndarray, ...]] = []
    lower = np.full(1, 1 / SYMBOLS)
    for order, grams, counts in reversed(levels):
        taken = _discounts(counts)[np.minimum(counts, 3)]
        contexts, where = np.unique(grams // SYMBOLS, return_inverse=True)
        totals = np.bincount(where, counts)
        backoff = np.bincount(where, taken) / totals
        below = lower[np.searchsorted(fitted[-1][0], grams % SYMBOLS ** (order - 1))] if fitted else lower
        lower = (counts - taken) / totals[where] + backoff[where] * below
        fitted.append((grams, np.log(lower), contexts, np.log(backoff)))
    return fitted


def log_probabilities(model: list[tuple[np.ndarray, ...]], grams: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The log-probability of each n-gram's last symbol after the ones before it."""
    if order == 0:
        return np.full(len(grams), -np.log(SYMBOLS))
    known, values, contexts, backoff = model[order - 1]
    place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    seen = known[place] == grams
    found = values[place]
    if not seen.all():
        missed = grams[~seen]
        before = np.minimum(np.searchsorted(contexts, missed // SYMBOLS), len(contexts) - 1)
        weight = np.where(contexts[before] == missed // SYMBOLS, backoff[before], 0.0)
        found[~seen] = weight + log_probabilities(model, missed % SYMBOLS ** (order - 1), order - 1)
    return found


def fit_model(docs: DataFrame) -> list[tuple[np.ndarray, ...]]:
    """The model of all texts, at eight bytes for each different n-gram."""
    counted = byte_windows.count(docs, grams_of).toPandas().sort_values("number")
    if counted.empty:
        return []
    fitted = fit_kneser_ney(counted["number"].to_numpy(), counted["n"].to_numpy())
    return [(grams.astype(np.uint32), logs.astype(np.float32), contexts.astype(np.uint32), backoff.astype(np.float32))
            for grams, logs, contexts, backoff in fitted]


def repetition(text: str, data: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated eight-word windows."""
    hashes = words.word_hashes(data)
    inside = ~words.SPACES[data]
    chars = int(np.count_nonzero(inside & ((data & 0xC0) != 0x80)))
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    covered = 0
    if len(hashes) >= WINDOW:
        windows = words.shingle_hashes(hashes, WINDOW)
        order = np.argsort(windows, kind="stable")
        same = windows[order][1:] == windows[order][:-1]
        repeated = np.zeros(len(windows), dtype=bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        starts = np.flatnonzero(repeated)
        if len(starts):
            covered = int(np.minimum(np.diff(starts, append=starts[-1] + WINDOW), WINDOW).sum())
    return len(hashes), chars, int(np.count_nonzero(MARKED[data])), len(lines) - len(set(lines)), covered


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "log_perplexity double, n_letters long")


def measured(docs: DataFrame, *columns: str) -> DataFrame:
    """Each document's ``columns`` as struct ``row`` beside its language and struct ``m`` of measures."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_model(docs))

    @F.pandas_udf(f"struct<{MEASURES.replace(' long', ': long').replace(' double', ': double')}>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows, model = [], shared.value
        for text in texts:
            text = text or ""
            data = byte_windows.utf8(text)
            letters = int(np.count_nonzero(LETTERS[data]))
            cost = -float(log_probabilities(model, grams_of(data).astype(np.uint32)).sum(dtype=np.float64)) / letters if letters else None
            rows.append((*repetition(text, data), cost, letters))
        return pd.DataFrame(rows, columns=[m.split()[0] for m in MEASURES.split(", ")])

    return docs.select(F.struct(*columns).alias("row"), F.col("lang").cast("string").alias("lang"),
                       measure(F.col("text").cast("string")).alias("m"))


def judged(docs: DataFrame, *columns: str) -> DataFrame:
    """``row`` (its ``columns``, or all), ``m``, base_failed and kept for every document.

    ``docs`` needs text and lang.  Only ``columns`` are stored while the bands
    are computed.  A null or empty text has no words and fails the base rules.  Repeated rows are judged alike.  Short texts vary more, so
    the band is wider for them.
    """
    scored = tables.kept(measured(docs, *(columns or ["*"])), "quality-measures")
    quartiles = scored.where(f"m.n_words >= {MIN_WORDS}").groupBy("lang").agg(
        F.percentile_approx("m.log_perplexity", [0.25, 0.5, 0.75], 10_000).alias("q"))
    bands = quartiles.select(F.col("lang").alias("of"), F.expr("q[1]").alias("centre"),
                             F.expr("greatest(q[2] - q[0], 0.01) / 2").alias("spread"))
    judged_rows = scored.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("of")), "left")
    failed = (F.col("m.n_words") < MIN_WORDS) | (
        100 * F.col("m.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("m.n_words"))
    distance = F.abs(F.col("m.log_perplexity") - F.col("centre"))
    allowed = BAND * F.col("spread") * F.sqrt(1 + 500 / F.col("m.n_letters"))
    return judged_rows.select("row", "m", "centre", "spread", failed.alias("base_failed"),
                              (~failed & F.coalesce(distance <= allowed, F.lit(False))).alias("kept"))


def of_good_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    return judged(docs).where("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every stored document."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text", "lang")
    return _ids_only(docs)


def _ids_only(docs: DataFrame) -> DataFrame:
    return judged(docs, "doc_id").select("row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines",
                                         "m.n_repeat_words", "base_failed", "kept", "m.log_perplexity")
