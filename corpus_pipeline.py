"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, root), where docs is what the stage before it
kept, and returns a DataFrame.  All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reposcope.llm import decontamination, language, ngram_join, packing, quality, tables


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return language.in_known_language(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outside the perplexity band of their language."""
    return quality.of_good_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table below ``root``."""
    return decontamination.without_leaks(docs, tables.read(spark, root, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into training windows."""
    return packing.pack(docs)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each stage's result is stored before the next one."""
    docs = tables.read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = tables.kept(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
