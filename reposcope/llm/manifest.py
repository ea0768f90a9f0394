"""Merkle manifest of a dataset, stored in blocks with a van Emde Boas layout.

Every row is a leaf.  The leaves of each group (say, a language) form a
binary tree, and the roots of all groups, in their order, form one more.  A node
is the hash of its children; a last node without a neighbour is hashed alone.

A tree is cut into blocks, aligned subtrees of ``HEIGHT`` levels; the roots of
one level of blocks are the leaves of the next.  Inside a block, the top half
of its levels is stored first, then each subtree below it, and each of these
parts is split the same way.  So a path from leaf to root touches few stretches of memory
whatever their size, and the place of any node follows from its depth and index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reposcope.llm import tables

HEIGHT = 12  # a full block has 4,096 leaves
DIGEST = 32


def digest(*columns: str) -> Column:
    """Hash of a row: each value's length in bytes, a colon and the value; ``-`` for a null."""
    values = [F.col(name).cast("string") for name in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def join_hash(*nodes: bytes) -> bytes:
    """Hash of nodes written one after the other as hex text."""
    return hashlib.sha256(b"".join(nodes).hex().encode()).digest()


@cache
def _splits(levels: int) -> list[tuple[int, int, int]]:
    """For each depth of a tree of ``levels`` levels: nodes in the part above, nodes in a part that starts
    here, and the depth where the part above starts."""
    found = [(0, 0, 0)] * levels

    def split(start: int, count: int) -> None:
        if count > 1:
            top = count // 2
            found[start + top] = ((1 << top) - 1, (1 << (count - top)) - 1, start)
            split(start, top)
            split(start + top, count - top)

    split(0, levels)
    return found


def place(levels: int, depth: int, index: int | np.ndarray) -> int | np.ndarray:
    """Where a tree of ``levels`` levels stores the node (or nodes) ``index`` of ``depth``."""
    offset = 0
    while depth:
        above, below, start = _splits(levels)[depth]
        offset += above + (index & above) * below
        index, depth = index >> (depth - start), start
    return offset


def build_block(leaves: list[bytes], height: int) -> np.ndarray:
    """The stored nodes of a block, one digest a row; nodes over no leaf stay zero."""
    stored = np.zeros(((2 << height) - 1, DIGEST), dtype=np.uint8)
    nodes = leaves
    for depth in range(height, -1, -1):
        stored[place(height + 1, depth, np.arange(len(nodes)))] = np.frombuffer(b"".join(nodes), np.uint8).reshape(-1, DIGEST)
        nodes = [join_hash(*nodes[at:at + 2]) for at in range(0, len(nodes), 2)]
    return stored


def siblings(stored: np.ndarray, height: int, count: int, index: int) -> tuple[bytes, str]:
    """The siblings on a leaf's way to the block's root, and for each level where it stands: l, r or - for none."""
    found, sides = [], []
    for depth in range(height, 0, -1):
        if index ^ 1 < count:
            found.append(stored[place(height + 1, depth, index ^ 1)].tobytes())
            sides.append("l" if index & 1 else "r")
        else:
            sides.append("-")
        index, count = index >> 1, (count + 1) >> 1
    return b"".join(found), "".join(sides)


def fold(leaf: bytes, path: bytes, sides: str) -> bytes:
    """The root that a leaf and the siblings on its way lead to."""
    at = 0
    for side in sides:
        other = path[at:at + DIGEST] if side != "-" else b""
        at += len(other)
        leaf = join_hash(other, leaf) if side == "l" else join_hash(leaf, other)
    return leaf


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``position``, counted from 0 in each group in the order of id and node.

    Sorted partitions are counted, not gathered, so a group may be of any size.
    """
    ordered = tables.kept(
        leaves.repartitionByRange("group", "id", "node").sortWithinPartitions("group", "id", "node")
        .withColumn("row", F.monotonically_increasing_id()), "manifest-leaves")
    ordered = ordered.withColumn("part", F.shiftright("row", 33))
    parts = ordered.groupBy("group", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = parts.select("group", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"))
    return ordered.join(shifts, ["group", "part"]).select(
        "group", "id", "node", (F.col("row") + F.col("shift")).alias("position"))


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    """The blocks over numbered nodes, each with its stored nodes and its root."""
    def build(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        own = min(height, (int(frame["total"].iloc[0]) - 1).bit_length())
        stored = build_block([bytes(node) for node in frame.sort_values("position")["node"]], own)
        return pd.DataFrame({"group": [key[0]], "block": [key[1]], "height": [own], "leaves": [len(frame)],
                             "nodes": [stored.tobytes()], "root": [stored[0].tobytes()]})

    totals = nodes.groupBy("group").agg(F.count(F.lit(1)).alias("total"))
    return (nodes.join(totals, "group").withColumn("block", F.shiftright("position", height)).groupBy("group", "block")
            .applyInPandas(build, "group string, block long, height int, leaves int, nodes binary, root binary"))


def _levels(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Blocks over the nodes, blocks over their roots and so on, until every group has a single block."""
    levels = []
    while True:
        levels.append(tables.kept(_blocks(nodes, height), "manifest-blocks"))
        if levels[-1].where("block > 0").isEmpty():
            return levels
        nodes = levels[-1].select("group", F.col("block").alias("position"), F.col("root").alias("node"))


def _ways(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The way (path and sides, see ``siblings``) from every node under the blocks of ``levels`` to the overall root.

    ``above`` has the way of the single top block of each group.
    """
    def unfold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                stored = np.frombuffer(row.nodes, np.uint8).reshape(-1, DIGEST)
                ways = [siblings(stored, row.height, row.leaves, index) for index in range(row.leaves)]
                yield pd.DataFrame({"group": row.group, "block": (row.block << HEIGHT) + np.arange(row.leaves),
                                    "path": [path + row.path for path, _ in ways],
                                    "sides": [sides + row.sides for _, sides in ways]})

    ways = above
    for level in reversed(levels):
        ways = level.drop("root").join(ways, ["group", "block"]).mapInPandas(
            unfold, "group string, block long, path binary, sides string")
    return ways


def _checked(leaves: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    """Proof of every leaf of one block, and the root that its copy leads to."""
    block = blocks.iloc[0]
    stored, height = np.frombuffer(block["nodes"], np.uint8).reshape(-1, DIGEST), block["height"]
    found = []
    for row in leaves.itertuples():
        path, sides = siblings(stored, height, block["leaves"], row.position & ((1 << HEIGHT) - 1))
        path, sides = path + block["path"], sides + block["sides"]
        folded = fold(bytes(row.copy), path, sides).hex() if row.copy is not None else None
        found.append((row.id, row.node.hex(), block["subroot"].hex(), hashlib.sha256(path.hex().encode()).hexdigest(), folded))
    return pd.DataFrame(found, columns=["id", "leaf", "subroot", "proof_sha256", "folded_root"]).astype({"id": "Int64"})


def _named(group: str) -> Column:
    """Group names that keep their order and tell a null, which comes first, from an empty name."""
    return F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))


class Manifest:
    """The stored trees over a dataset: its numbered ``leaves``, the blocks over them, and the ``root`` (hex) over all."""

    def __init__(self, rows: DataFrame):
        """``rows`` has group, id (long) and leaf (hex digest) of every row.

        A null group comes first, like a null id.  Rows that repeat an id are
        leaves of their own, in the order of their digests.  Without rows the root is null.
        """
        self.leaves = _numbered(rows.select(_named("group").alias("group"), "id", F.unhex("leaf").alias("node")))
        self.levels = _levels(self.leaves, HEIGHT)
        self.groups = _numbered(self.levels[-1].select(
            F.lit("").alias("group"), F.col("group").alias("id"), F.col("root").alias("node")))
        self.group_levels = _levels(self.groups, HEIGHT)
        top = self.group_levels[-1].select("root").first()
        self.root = bytes(top["root"]).hex() if top else None

    def check(self, copies: DataFrame) -> DataFrame:
        """Check a copy of the dataset against the root, row by row.

        ``copies`` has group, id and leaf like the rows of the manifest.  Returns one row per
        leaf of the manifest: id, leaf, subroot (of its group), root, proof_sha256 (hash of the
        siblings on its way to the root), folded_root (where the copy's digest leads on that way)
        and verified (whether that is the root).  A row missing from the copy has no folded_root and is
        not verified; of copies that repeat an id, the one with the smallest digest counts.
        """
        start = self.group_levels[-1].select("group", "block", F.lit(b"").alias("path"), F.lit("").alias("sides"))
        tops = (self.groups.join(_ways(self.group_levels, start).withColumnRenamed("block", "position"), ["group", "position"])
                .select(F.col("id").alias("group"), F.lit(0).cast("long").alias("block"), "path", "sides"))
        subroots = self.groups.select(F.col("id").alias("group"), F.col("node").alias("subroot"))
        blocks = self.levels[0].drop("root").join(_ways(self.levels[1:], tops), ["group", "block"]).join(subroots, "group")
        copied = (copies.groupBy(_named("group").alias("its_group"), F.col("id").alias("its_id"))
                  .agg(F.unhex(F.min("leaf")).alias("copy")))
        leaves = self.leaves.join(copied, (F.col("group") == F.col("its_group")) & F.col("id").eqNullSafe(F.col("its_id")), "left")
        checked = (leaves.withColumn("block", F.shiftright("position", HEIGHT))
                   .select("group", "block", "position", "id", "node", "copy").groupBy("group", "block")
                   .cogroup(blocks.groupBy("group", "block"))
                   .applyInPandas(_checked, "id long, leaf string, subroot string, proof_sha256 string, folded_root string"))
        root = F.lit(self.root)
        return checked.select("id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                              F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))


def document_leaves(docs: DataFrame) -> DataFrame:
    """group, id and leaf of documents, grouped by language."""
    return docs.select(F.col("lang").alias("group"), F.col("doc_id").cast("long").alias("id"),
                       digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"))
