"""Web pages searched for passages copied from the collection's texts."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reposcope.functions.urls import canonical_url
from reposcope.plans.search import text_terms
from reposcope.plans.texts import build_verified_texts, text_body, with_reason
from reposcope.session import fresh_dir
from reposcope.sources import read_table, write_table

# Python workers rebuild this module's UDFs from their pickled code, so they
# run where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN = 12  # terms in a row that make a copied passage


def page_texts(pages: DataFrame) -> DataFrame:
    """(canonical_url, text_body) of each page's latest verified fetch; of fetches at one time, the highest id counts."""
    verified = with_reason(pages).filter(F.col("reason").isNull())
    return (verified.groupBy(canonical_url(F.col("url")).alias("canonical_url"))
            .agg(F.max(F.struct("fetched_at", "fetch_id", text_body(F.col("body")).alias("text_body"))).alias("last"))
            .select("canonical_url", "last.text_body"))


def runs(texts: DataFrame, key: str) -> DataFrame:
    """The runs (see ``term_runs``) of every text."""
    return term_runs(texts.select(key, text_terms(F.col("text_body")).alias("terms")), key)


def term_runs(texts: DataFrame, key: str) -> DataFrame:
    """Every run of ``RUN`` of the ``terms`` of every text: key, place (from 0), and the run's hash in two parts (run, check)."""
    terms = texts.filter(F.size("terms") >= RUN)
    hashed = F.expr(f"transform(sequence(1, size(terms) - {RUN - 1}), at -> struct("
                    f"xxhash64(slice(terms, at, {RUN})) as run, hash(slice(terms, at, {RUN})) as check))")
    return terms.select(key, F.posexplode(hashed).alias("place", "h")).select(key, "place", "h.run", "h.check")


@F.pandas_udf(T.StructType().add("n_copied", T.LongType()).add("longest", T.LongType()))
def passage_sizes(places: pd.Series, shifts: pd.Series) -> pd.DataFrame:
    """Terms covered by the matched runs of a page, and terms of the longest passage.

    ``places`` are where the runs start on the page, ``shifts`` how much further on they start in the source.
    """
    found = []
    for place, shift in zip(places, shifts):
        starts = np.unique(place)
        covered = int(np.minimum(np.diff(starts, append=starts[-1] + RUN), RUN).sum())
        order = np.lexsort((place, shift))
        place, shift = place[order], shift[order]
        breaks = np.flatnonzero((np.diff(place) != 1) | (np.diff(shift) != 0)) + 1
        longest = int(np.diff([0, *breaks, len(place)]).max()) + RUN - 1
        found.append((covered, longest))
    return pd.DataFrame(found, columns=["n_copied", "longest"])


def build_discover_reposts(pages: DataFrame, verified: DataFrame, sightings: DataFrame) -> DataFrame:
    """Every page and source text that share ``RUN`` or more terms in a row.

    Runs of terms meet by hash.  Only runs that some page has are taken from the
    sources, so the join holds what was copied and not the collection.  Hash keys of widely copied
    passages are split by adaptive skew handling.
    """
    texts = write_table(page_texts(pages), fresh_dir(pages.sparkSession, "page_texts"))
    on_pages = write_table(runs(texts, "canonical_url"), fresh_dir(pages.sparkSession, "page_runs"))
    in_sources = runs(verified, "content_sha256").withColumnRenamed("place", "source_place").join(
        on_pages.select("run", "check").distinct(), ["run", "check"], "left_semi")
    matched = (on_pages.join(in_sources, ["run", "check"]).groupBy("canonical_url", "content_sha256")
               .agg(F.collect_list("place").alias("places"), F.collect_list(F.col("source_place") - F.col("place")).alias("shifts")))
    sizes = matched.select("canonical_url", "content_sha256", passage_sizes("places", "shifts").alias("sizes"))
    terms = texts.select("canonical_url", F.size(text_terms(F.col("text_body"))).cast("bigint").alias("n_terms"))
    reported = sightings.select(canonical_url(F.col("url")).alias("canonical_url")).distinct().withColumn("reported", F.lit(True))
    return (sizes.join(terms, "canonical_url").join(reported, "canonical_url", "left")
            .select("canonical_url", "content_sha256", "sizes.*", "n_terms",
                    F.coalesce("reported", F.lit(False)).alias("reported")))


def discover_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Pages that copy passages of the collection's texts, reported or not."""
    return build_discover_reposts(read_table(spark, root, "repost_pages"),
                                  build_verified_texts(read_table(spark, root, "file_texts")),
                                  read_table(spark, root, "repost_sightings"))
