"""Exact Jaccard join on word shingles, with prefix filters under several token orders.

Two sets of sizes n and m whose Jaccard similarity reaches t share at least
t * max(n, m) shingles.  So, however all shingles are ordered, the first
n - ceil(t * n) + 1 shingles of one set and the like prefix of the other have
a member in common.  That holds for every order at once: a pair is verified
only if its prefixes meet under all of ``ORDERS``.  All orders put shingles
found in one set only first; such shingles never match, so a set whose prefix
holds nothing else has no partner and leaves at once.

Postings travel packed: a task writes one row per hash range, holding its
shingle hashes and their sets as byte arrays (eight bytes a posting).  Documents with equal
sets share one entry from the start, so copies cost nothing later on.

Links between sets are looked for in two ways.  First each posting list is
compared with one central member, which joins large groups of near copies in
linear work; then only members of different components are compared.  Nothing
is capped: what is left out are pairs already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.llm import tables, words
from reposcope.llm.components import component_labels
from reposcope.llm.tokens import forget_words

WORDS, PERCENT = 5, 75
# Postings that one hash range holds on average; it bounds the memory of a task.
RANGE_POSTINGS = 2_000_000
# Shingles that a task holds before it writes their postings.
HELD_SHINGLES = 500_000


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int | None, np.ndarray, int]]:
    """Document id, sorted distinct shingle hashes and identity of each set."""
    forget_words()
    for doc_id, data in zip(batch.column(0).to_pylist(), words.utf8(batch.column(1))):
        tokens = np.unique(words.shingle_hashes(words.word_hashes(data, lower=True), size))
        # A sum over mixed hashes, so equal sets get equal ids.
        total = int(words.mix(tokens ^ words.MIX_2).sum(dtype=np.uint64)) if len(tokens) else 0
        yield doc_id, tokens, int(np.uint64(total).astype(np.int64))


def shingle_sets(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """doc_id, n_shingles and set_id (equal for equal sets; null for texts without words)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc_id, len(tokens), key if len(tokens) else None) for doc_id, tokens, key in _sets(batch, size)]
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "n_shingles", "set_id"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_id long")


def _packed(sets: dict[int, np.ndarray], bits: int) -> pa.RecordBatch:
    """Shingle hashes of several sets and the sets that hold them, one row per hash range."""
    keys = np.fromiter(sets, dtype=np.int64, count=len(sets))
    owners = np.repeat(np.arange(len(keys), dtype=np.uint32), [len(t) for t in sets.values()])
    tokens = np.concatenate(list(sets.values()))
    ranges = (tokens >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(ranges, kind="stable")
    ranges, owners = ranges[order], owners[order]
    low = (tokens[order] >> np.uint64(32 - bits)).astype(np.uint32)
    cuts = np.flatnonzero(np.diff(ranges)) + 1
    out = []
    for start, end in zip([0, *cuts], [*cuts, len(ranges)]):
        present, local = np.unique(owners[start:end], return_inverse=True)
        out.append((int(ranges[start]), low[start:end].tobytes(), local.astype(np.uint32).tobytes(),
                    keys[present].tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(zip(*out), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
        names=["hash_range", "hashes", "owners", "sets"])


def _packed_postings(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """The postings of all sets, packed whenever ``HELD_SHINGLES`` have come together."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = {}, 0
        for batch in batches:
            for _, tokens, key in _sets(batch, size):
                if len(tokens) and key not in sets:
                    sets[key] = tokens
                    held += len(tokens)
                if held >= HELD_SHINGLES:
                    yield _packed(sets, bits)
                    sets, held = {}, 0
        if sets:
            yield _packed(sets, bits)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "hash_range long, hashes binary, owners binary, sets binary")


def _shared(group: pd.DataFrame) -> pd.DataFrame:
    """The postings of shingles that two or more sets hold, with the number of those sets."""
    hashes = np.concatenate([np.frombuffer(h, dtype=np.uint32) for h in group["hashes"]])
    sets = np.concatenate([np.frombuffer(s, dtype=np.int64)[np.frombuffer(o, dtype=np.uint32)]
                           for s, o in zip(group["sets"], group["owners"])])
    order = np.argsort(hashes, kind="stable")
    hashes, sets = hashes[order], sets[order]
    same = hashes[1:] == hashes[:-1]
    repeated = np.zeros(len(hashes), dtype=bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    hashes, sets = hashes[repeated], sets[repeated]
    order = np.lexsort((sets, hashes))
    hashes, sets = hashes[order], sets[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (sets[1:] != sets[:-1])
    hashes, sets = hashes[first], sets[first]
    _, where, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    n_sets = counts[where] if len(hashes) else np.empty(0, dtype=np.int64)
    many = n_sets > 1
    token = (np.int64(group["hash_range"].iloc[0]) << np.int64(32)) | hashes[many].astype(np.int64)
    return pd.DataFrame({"set_id": sets[many], "token": token, "n_sets": n_sets[many]})


# Orders of the shared shingles, each an expression over struct s(n_sets, token).
ORDERS = {
    "rare_first": "struct(s.n_sets, s.token)",
    "by_hash": "struct(xxhash64(s.token) as a, s.token)",
    "by_second_hash": "struct(xxhash64(s.token, 7) as a, s.token)",
}


def _linkable(postings: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Sets that may have a partner, with their shared shingles and a prefix under each order."""
    need = f"cast(ceil({percent} * n / 100) as int)"
    grouped = (postings.groupBy("set_id").agg(F.collect_list(F.struct("n_sets", "token")).alias("held"))
               .join(sizes, "set_id").where(f"size(held) >= {need}"))
    # Unique shingles come first in every order and take up part of the prefix.
    left = f"size(held) - {need} + 1"
    prefixes = [
        F.expr(f"transform(slice(array_sort(transform(held, s -> {order})), 1, {left}), s -> s.token)").alias(name)
        for name, order in ORDERS.items()]
    return grouped.select("set_id", "n", F.expr("transform(held, s -> s.token)").alias("tokens"),
                          (F.col("n") - F.size("held")).alias("n_unique"), *prefixes)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose prefixes meet under every order and whose similarity reaches the threshold."""
    side = lambda name: sets.select(F.col("set_id").alias(name), *[
        F.col(c).alias(f"{name}_{c}") for c in ("n", "tokens", *ORDERS)])
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    for order in ORDERS:
        both = both.where(F.arrays_overlap(f"a_{order}", f"b_{order}"))
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return both.where(100 * common >= percent * (F.col("a_n") + F.col("b_n") - common)).select("a", "b")


def _prefix_postings(sets: DataFrame) -> DataFrame:
    """The shingles of each set's prefix, rare ones first, with ``rest``: how many of the set follow, itself included."""
    return sets.select("set_id", "n", "n_unique", F.posexplode("rare_first").alias("at", "token")).select(
        "set_id", "n", "n_unique", "token", (F.col("n") - F.col("n_unique") - F.col("at")).alias("rest"))


def _in_reach(percent: int) -> Column:
    """Whether two sets could still be similar if the shingle joined on is the first they share.

    The first one of a similar pair always passes; later ones mostly do not, so few pairs come up twice.
    """
    return (100 + percent) * F.least("a_rest", "b_rest") >= percent * (F.col("a_n") + F.col("b_n"))


def _central_pairs(prefixes: DataFrame) -> DataFrame:
    """Every set beside the central set of each of its posting lists.

    The centre has the fewest shingles of its own: among edited copies of a
    text, the one closest to the others.
    """
    centres = prefixes.groupBy("token").agg(F.min(F.struct("n_unique", "set_id")).alias("centre"))
    return (prefixes.join(centres, "token").select(F.col("centre.set_id").alias("a"), F.col("set_id").alias("b"))
            .where("a != b").distinct())


def _open_pairs(prefixes: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a prefix shingle but no component yet, and are in reach of each other."""
    known = prefixes.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    mixed = known.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    known = known.join(mixed.select("token"), "token", "left_semi")
    a = known.select("token", F.col("set_id").alias("a"), F.col("n").alias("a_n"), F.col("rest").alias("a_rest"),
                     F.col("label").alias("a_label"))
    b = known.select(F.col("token").alias("b_token"), F.col("set_id").alias("b"), F.col("n").alias("b_n"),
                     F.col("rest").alias("b_rest"), F.col("label").alias("b_label"))
    near = (F.col("token") == F.col("b_token")) & (F.col("a_label") < F.col("b_label"))
    return a.join(b, near & _in_reach(percent)).select("a", "b").distinct()


def similar_documents(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest doc_id reachable by links.  ASCII letters are compared in lower
    case.  A text with fewer than ``size`` words is one shingle.  Null, empty
    and blank texts have no shingles and stand alone; so do rows with a null
    doc_id that resemble nothing (their component_id is null).  Repeated rows are
    copies like any other.
    """
    found = tables.kept(shingle_sets(docs, size), "shingle-sets")
    sizes = found.where("set_id is not null").groupBy("set_id").agg(F.max("n_shingles").alias("n"))
    total = found.agg(F.sum("n_shingles")).first()[0] or 0
    bits = min(31, max(6, int(total // RANGE_POSTINGS).bit_length()))
    postings = (_packed_postings(docs, size, bits).groupBy("hash_range")
                .applyInPandas(_shared, "set_id long, token long, n_sets long"))
    sets = tables.kept(_linkable(postings, sizes, percent), "linkable-sets")
    prefixes = _prefix_postings(sets)
    links = tables.kept(_verified(_central_pairs(prefixes), sets, percent), "central-links")
    labels = component_labels(links, "a", "b").withColumnRenamed("node", "set_id")
    rest = tables.kept(_verified(_open_pairs(prefixes, labels, percent), sets, percent), "further-links")
    if not rest.isEmpty():
        labels = component_labels(links.unionByName(rest), "a", "b").withColumnRenamed("node", "set_id")
    return _with_components(found, labels)


def _with_components(found: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with the smallest doc_id of its component."""
    own = found.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    groups = own.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    firsts = groups.groupBy("label").agg(F.min("first_id").alias("component_id"))
    members = groups.join(firsts, "label").select("set_id", "component_id")
    return found.join(members, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without near copies: the smallest doc_id of every group stays, with all its columns.

    Rows without a doc_id stay, since none of them can stand for a group.  Of
    rows that repeat a doc_id, all stay or none.
    """
    groups = similar_documents(docs, size, percent)
    copies = groups.where("component_id < doc_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all stored documents."""
    return similar_documents(tables.read(spark, root, "documents"))
