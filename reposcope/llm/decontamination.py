"""Benchmark passages inside documents, found by the shingles that both hold.

A window has as many words as the benchmark item it is compared with.  The two
match if the weighted Jaccard similarity of their five-word shingles is high
enough, a shingle's weight being how often it occurs.

A window that lacks all of an item's rarest shingles cannot reach the
similarity, so an exact join on those finds every text to look at.  In such a
text only windows with enough shingles of the item are compared.  Both
bounds follow from the similarity asked for, so no match is lost.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reposcope.llm import tables

WORDS, PERCENT = 5, 75
# Benchmark shingles sent to every executor at most (16 bytes each); more are joined by shuffle.
BROADCAST_SHINGLES = 2_000_000

WORD_LIST = "filter(split(lower(cast(text as string)), '[^\\\\p{L}\\\\p{N}]+'), w -> w != '')"
SHINGLES = f"""if(size(words) >= {WORDS}, transform(sequence(0, size(words) - {WORDS}),
    i -> xxhash64({', '.join(f'words[i + {k}]' if k else 'words[i]' for k in range(WORDS))})),
    cast(array() as array<bigint>))"""
# Where a text has shingles of the item.
PLACES = "filter(sequence(0, size(shingles) - 1), i -> array_contains(item_shingles, shingles[i]))"
# Windows that end in a shingle of the item and hold ``needed`` of them.  The first of the best windows is always
# among them: one place earlier it would hold less, so its last shingle is the item's.
STARTS = """array_distinct(transform(
    filter(places, (p, i) -> get(places, i - needed + 1) > p - size(item_shingles)),
    p -> greatest(0, p - size(item_shingles) + 1)))"""
WINDOWS = f"""transform({STARTS},
    at -> named_struct('start', at, 'shingles', slice(shingles, at + 1, size(item_shingles))))"""
COMMON = """aggregate(array_intersect(shingles, item_shingles), 0, (n, s) -> n + least(
    size(filter(shingles, x -> x = s)), size(filter(item_shingles, x -> x = s))))"""


def _shingled(texts: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the shingles of each text."""
    return texts.select(*columns, F.expr(WORD_LIST).alias("words")).select(*columns, F.expr(SHINGLES).alias("shingles"))


def _rarest(items: DataFrame, percent: int) -> DataFrame:
    """shingle and item_key: so many of each item's shingles that a match must hold one, the benchmark's rarest first."""
    each = items.select("item_key", F.size("item_shingles").alias("n"), F.explode("item_shingles").alias("shingle"))
    order = Window.partitionBy("item_key").orderBy("n_uses", "shingle")
    ranked = (each.join(each.groupBy("shingle").agg(F.count("*").alias("n_uses")), "shingle")
              .withColumn("rank", F.row_number().over(order)))
    return ranked.where(f"rank <= n * {100 - percent} div 100 + 1").select("shingle", "item_key").distinct()


def leaks(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Benchmark items that texts contain: text_key (xxhash64 of the text), item_id, start and similarity.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored.  Case and punctuation do not count.  ``start``
    is the first word of the best window, counted from 0; of equally good ones the first counts.  Null and empty
    texts contain nothing; items of fewer than five words, null ones included, are
    not looked for.  Equal texts share one row per item.
    """
    named = tables.kept(_shingled(benchmark, "item_id").where("size(shingles) > 0")
                        .select("item_id", F.xxhash64("shingles").alias("item_key"), F.col("shingles").alias("item_shingles")),
                        "benchmark-items")
    items = named.select("item_key", "item_shingles").dropDuplicates(["item_key"])
    rarest = tables.kept(_rarest(items, percent), "benchmark-shingles")
    if rarest.count() <= BROADCAST_SHINGLES:
        rarest = F.broadcast(rarest)
    keyed = docs.select(F.xxhash64(F.col("text").cast("string")).alias("text_key"), "text")
    # The array is made inside explode: a column of its own would be filtered first, and split the text again per word.
    pairs = tables.kept(keyed.select("text_key", F.expr(WORD_LIST).alias("words"))
                        .select("text_key", F.explode(F.expr(SHINGLES)).alias("shingle"))
                        .join(rarest, "shingle").select("text_key", "item_key").distinct(), "leak-pairs")
    held = keyed.join(pairs.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
    needed = f"({percent} * (least(size(shingles), size(item_shingles)) + size(item_shingles)) + {99 + percent}) div {100 + percent}"
    windows = (_shingled(held, "text_key").join(pairs, "text_key").join(items, "item_key")
               .withColumns({"places": F.expr(PLACES), "needed": F.expr(f"cast(greatest(1, {needed}) as int)")})
               .select("text_key", "item_key", "item_shingles", F.explode(F.expr(WINDOWS)).alias("w"))
               .select("text_key", "item_key", "item_shingles", "w.start", "w.shingles"))
    common = F.expr(COMMON)
    similarity = common / (F.size("shingles") + F.size("item_shingles") - common)
    best = (windows.select("text_key", "item_key", "start", similarity.alias("similarity"))
            .groupBy("text_key", "item_key").agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
            .where(F.col("best.similarity") >= percent / 100))
    return (best.join(named.select("item_key", "item_id").distinct(), "item_key")
            .select("text_key", "item_id", (-F.col("best.col2")).alias("start"), "best.similarity"))


def leaked_documents(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, item_id, start and similarity for each benchmark item a document contains."""
    keyed = docs.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_key"))
    return keyed.join(leaks(docs, benchmark, percent), "text_key").drop("text_key")


def without_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = leaks(docs, benchmark, percent).select("text_key").distinct()
    return docs.join(found, F.xxhash64(docs["text"].cast("string")) == found["text_key"], "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items contained in stored documents."""
    return leaked_documents(tables.read(spark, root, "documents").select("doc_id", "text"),
                            tables.read(spark, root, "benchmark"))
