"""Quoted lines of web pages aligned with the texts they were taken from."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reposcope.plans.passages import RUN, page_texts, term_runs
from reposcope.plans.search import text_terms
from reposcope.plans.texts import build_verified_texts
from reposcope.session import fresh_dir
from reposcope.sources import read_table, write_table

# Python workers rebuild this module's UDFs from their pickled code, so they
# run where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDIT = 1 << 32  # one edit outweighs any difference in length


def closest_stretch(line: np.ndarray, source: np.ndarray) -> list[int]:
    """[edits, first, last]: the stretch of ``source`` that takes the fewest single-term edits to become ``line``.

    Both are term numbers; positions count from 1.  Of equally close stretches
    the shortest counts, then the earliest.  Time grows with the product of both
    lengths, memory with the source alone.
    """
    skipped = np.arange(len(source) + 1) * (EDIT + 1)
    cost = np.zeros(len(source) + 1, np.int64)  # of the line so far, by where its stretch ends: edits * EDIT + length
    for term in line:
        taken = cost[:-1] + np.where(source == term, 1, EDIT + 1)
        cost += EDIT
        np.minimum(cost[1:], taken, out=cost[1:])
        cost = np.minimum.accumulate(cost - skipped) + skipped
    last = int(cost.argmin())
    edits, length = divmod(int(cost[last]), EDIT)
    return [edits, last - length + 1, last]


@F.pandas_udf(T.ArrayType(T.ArrayType(T.LongType())))
def closest_stretches(lines: pd.Series, sources: pd.Series) -> pd.Series:
    """``closest_stretch`` of each line in its source, all given as terms with a blank between them."""
    found = []
    for quoted, source in zip(lines, sources):
        numbers, known = pd.factorize(np.array(source.split(" "), object))
        known, padded, stretches = pd.Index(known), f" {source} ", []
        for line in quoted:
            at = padded.find(f" {line} ")
            if at >= 0:  # word for word
                first = padded.count(" ", 0, at + 1)
                stretches.append([0, first, first + line.count(" ")])
            else:
                stretches.append(closest_stretch(known.get_indexer(line.split(" ")), numbers))
        found.append(stretches)
    return pd.Series(found)


def build_excerpt_edits(pages: DataFrame, verified: DataFrame) -> DataFrame:
    """Every line of a page that shares ``RUN`` or more terms in a row with a source, aligned with that source.

    Lines and sources meet by the hashes of such runs.  The lines that a page takes from one source are aligned
    together, so a source travels once per page that quotes it and no task gathers all pages of a popular source.
    """
    spark = pages.sparkSession
    split = page_texts(pages).select("canonical_url", F.posexplode(F.split("text_body", "\n")).alias("at", "text"))
    lines = write_table(
        split.select(F.struct("canonical_url", (F.col("at") + 1).cast("bigint").alias("line_no")).alias("line"),
                     text_terms(F.col("text")).alias("terms")).filter(F.size("terms") >= RUN), fresh_dir(spark, "page_lines"))
    sources = write_table(verified.select("content_sha256", text_terms(F.col("text_body")).alias("terms"))
                          .filter(F.size("terms") >= RUN), fresh_dir(spark, "source_terms"))
    in_lines = term_runs(lines, "line").select("line", "run", "check").distinct()
    in_sources = term_runs(sources, "content_sha256").select("content_sha256", "run", "check").join(
        in_lines.select("run", "check").distinct(), ["run", "check"], "left_semi").distinct()
    quotes = in_lines.join(in_sources, ["run", "check"]).select("line", "content_sha256").distinct()
    per_page = (quotes.join(lines, "line").groupBy("line.canonical_url", "content_sha256")
                .agg(F.collect_list(F.struct("line.line_no", F.size("terms").cast("bigint").alias("n_terms"),
                                             F.array_join("terms", " ").alias("text"))).alias("lines")))
    aligned = per_page.join(sources, "content_sha256").select(
        "canonical_url", "content_sha256", F.col("lines.line_no").alias("line_no"), F.col("lines.n_terms").alias("n_terms"),
        closest_stretches(F.col("lines.text"), F.array_join("terms", " ")).alias("found"))
    each = aligned.select("canonical_url", "content_sha256", F.explode(F.arrays_zip("line_no", "n_terms", "found")).alias("q"))
    return each.select("canonical_url", "q.line_no", "content_sha256", "q.n_terms", F.col("q.found")[0].alias("n_edits"),
                       F.col("q.found")[1].alias("source_start"), F.col("q.found")[2].alias("source_end"))


def excerpt_edits(spark: SparkSession, root: str) -> DataFrame:
    """Where each quoted line of a web page was taken from, and how many of its words were altered."""
    return build_excerpt_edits(read_table(spark, root, "repost_pages"), build_verified_texts(read_table(spark, root, "file_texts")))
