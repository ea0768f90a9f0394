"""Language identification by nearest centroid over TF-IDF letter trigrams.

A text becomes a unit vector of hashed letter trigrams.  Each language has a
few centroids, found by clustering its training vectors, so that differing
kinds of text in one language (prose, lists, tables) get a centre each.  The
closest centroid by cosine names the language.  A text that is much farther
from every centroid than texts of its length usually are is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.llm import tables
from reposcope.llm.tokens import forget_words

DIMENSIONS = 8192
# Expected number of labelled texts per language that the centroids are fitted on.
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS_PER_LANGUAGE = 4
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Centroid rows with their languages, trigram weights, and the least cosine by log2 of length."""

    languages: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    least_cosine: np.ndarray


def trigrams(text: str | None) -> np.ndarray:
    """Hashed letter trigrams of a whole text; other characters count as gaps. Empty without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(codes):
        return codes
    present = np.flatnonzero(np.bincount(codes))
    letter = np.zeros(int(present[-1]) + 1, dtype=np.uint32)
    letter[present] = [code if chr(code).isalpha() else 0 for code in present.tolist()]
    padded = np.zeros(len(codes) + 2, dtype=np.uint32)
    padded[1:-1] = letter[codes]
    first, middle, last = padded[:-2], padded[1:-1], padded[2:]
    mixed = (first * np.uint32(0x9E3779B1) + middle) * np.uint32(0x85EBCA77) + last
    return ((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(19))[middle > 0]


def _weights(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams present and the damped count of each."""
    counts = np.bincount(grams, minlength=DIMENSIONS)
    present = np.flatnonzero(counts)
    return present, np.log1p(counts[present]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, count: int, steps: int = 10) -> np.ndarray:
    """Centroids of unit vectors; the first is the overall mean, each next starts at the farthest vector."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(steps):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.vstack([vectors[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k]
                                   for k in range(len(centres))]))
    return centres.astype(np.float32)


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` different texts of each language (text, lang), picked by a hash of the text.

    A text that is repeated counts once, however often it occurs.
    """
    known = labelled.select("text", F.col("lang").cast("string").alias("lang")).where(
        "lang is not null and text is not null")
    counts = {row["lang"]: row["n"] for row in
              known.groupBy("lang").agg(F.approx_count_distinct("text", 0.02).alias("n")).collect()}
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / count)).otherwise(share)
    return known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates()


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
        clusters: int = CENTROIDS_PER_LANGUAGE) -> LanguageModel:
    """Learn centroids from ``text`` and non-null ``lang``.

    The sample (see ``training_sample``) bounds the memory, and runs agree.  Null texts and
    texts without letters teach nothing; without any usable row the model knows no language.
    """
    @F.pandas_udf("struct<grams: binary, weights: binary>")
    def vector(texts: pd.Series) -> pd.DataFrame:
        pairs = [_weights(trigrams(text)) for text in texts]
        return pd.DataFrame({"grams": [p.astype(np.uint16).tobytes() for p, _ in pairs],
                             "weights": [w.tobytes() for _, w in pairs]})

    rows = training_sample(labelled, per_language).select("lang", vector("text").alias("v")).select("lang", "v.*").toPandas()
    rows = rows[rows["grams"].map(len) > 0].sort_values(["lang", "grams"])
    grams = [np.frombuffer(g, dtype=np.uint16) for g in rows["grams"]]
    holders = np.bincount(np.concatenate(grams), minlength=DIMENSIONS) if grams else np.zeros(DIMENSIONS)
    idf = (np.log((1 + len(rows)) / (1 + holders)) + 1).astype(np.float32)
    names, centres, cosines, sizes = [], [], [], []
    for lang, part in rows.groupby("lang"):
        vectors = np.zeros((len(part), DIMENSIONS), dtype=np.float32)
        for row, (g, w) in enumerate(zip(part["grams"], part["weights"])):
            present = np.frombuffer(g, dtype=np.uint16)
            vectors[row, present] = np.frombuffer(w, dtype=np.float32) * idf[present]
        vectors = _unit(vectors)
        found = _cluster(vectors, clusters)
        names += [lang] * len(found)
        centres.append(found)
        cosines.append((vectors @ found.T).max(axis=1))
        sizes.append(np.count_nonzero(vectors, axis=1))
    return LanguageModel(np.array(names, dtype=object),
                         np.vstack(centres) if centres else np.zeros((0, DIMENSIONS), dtype=np.float32), idf,
                         _least_cosines(np.concatenate(cosines or [[]]), np.concatenate(sizes or [[]])))


def _least_cosines(cosines: np.ndarray, sizes: np.ndarray, enough: int = 50) -> np.ndarray:
    """Half the first percentile of training cosines, for each log2 of the number of distinct trigrams.

    Lengths with too few examples take the limit of the next shorter length, and none below that.
    """
    least, limit = np.zeros(32), 0.0
    steps = np.log2(np.maximum(sizes, 1)).astype(int)
    for step in range(32):
        own = cosines[steps == step]
        limit = max(limit, float(np.quantile(own, 0.01)) / 2) if len(own) >= enough else limit
        least[step] = limit
    return least


def identify(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of lang_pred, score (cosine, 0 to 1) and rejected for a text column.

    The whole text counts.  Null texts and texts without a letter get ``und``
    and 0 and are rejected, as is everything if the model knows no language.
    """
    shared = spark.sparkContext.broadcast((model.languages, model.centroids, model.idf, model.least_cosine))

    @F.pandas_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        forget_words()
        (languages, centroids, idf, least_cosine), rows = shared.value, []
        for text in texts:
            present, weights = _weights(trigrams(text))
            if not len(present) or not len(centroids):
                rows.append((UNKNOWN, 0.0, True))
                continue
            weights = weights * idf[present]
            cosines = centroids[:, present] @ (weights / np.linalg.norm(weights))
            best = int(cosines.argmax())
            score = float(min(max(cosines[best], 0.0), 1.0))
            rows.append((languages[best], score, score < least_cosine[int(np.log2(len(present)))]))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    return nearest(text)


def held_out() -> Column:
    """Whether a document is kept from training: a quarter, by checksum of doc_id (false for a null id)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    """A model of the labelled documents that are not held out."""
    return fit(docs.where(~held_out()).select("text", "lang"))


def predict_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score and rejected for every document; repeated rows are predicted alike."""
    verdict = identify(docs.sparkSession, fit_on_documents(docs), F.col("text"))
    return docs.select("doc_id", held_out().alias("held_out"), verdict.alias("verdict")).select(
        "doc_id", "held_out", "verdict.*")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text is not rejected, with all their columns."""
    verdict = identify(docs.sparkSession, fit_on_documents(docs), F.col("text"))
    return docs.where(~verdict.getField("rejected"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every stored document."""
    return predict_languages(tables.read(spark, root, "documents"))
