"""The manifest's roots and proofs equal those of plainly built trees."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reposcope.llm import manifest
from tests.llm.odd_documents import documents, no_documents


def hashed(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([hashed(*levels[-1][at:at + 2]) for at in range(0, len(levels[-1]), 2)])
    return levels


def way(levels: list[list[str]], index: int) -> str:
    return "".join((nodes[at:at + 1] or [""])[0] for step, nodes in enumerate(levels[:-1]) for at in [(index >> step) ^ 1])


@pytest.mark.parametrize("levels", range(1, 11))
def test_every_node_has_its_own_place(levels):
    places = np.concatenate([np.atleast_1d(manifest.place(levels, depth, np.arange(1 << depth))) for depth in range(levels)]
                            if levels > 1 else [np.zeros(1, dtype=int)])
    assert sorted(places) == list(range((1 << levels) - 1))


def test_subtrees_lie_together():
    # Four levels: the top two first, then each of the four subtrees below in one piece.
    for subtree in range(4):
        root = manifest.place(4, 2, subtree)
        assert [manifest.place(4, 3, 2 * subtree + side) for side in (0, 1)] == [root + 1, root + 2]
        assert root == 3 + 3 * subtree


@pytest.mark.parametrize("height", [2, 12])
def test_proofs_equal_plain_trees(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    sizes = {None: 1, "": 2, "de": 37, "en": 64, "é": 5}
    rows = [(group, None if at == 0 and group == "de" else at, hashed(str(group), str(at)))
            for group, size in sizes.items() for at in range(size)]
    copies = [(group, at, hashed("changed") if at == 3 else leaf) for group, at, leaf in rows if at != 4]
    schema = "group string, id long, leaf string"
    found = manifest.Manifest(spark.createDataFrame(rows, schema)).check(spark.createDataFrame(copies, schema)).collect()
    trees = {group: tree([leaf for owner, _, leaf in rows if owner == group]) for group in sizes}
    top = tree([trees[group][-1][0] for group in sizes])
    expected = {trees[group][0][at]: (trees[group][-1][0], top[-1][0], hashed(way(trees[group], at) + way(top, order)))
                for order, group in enumerate(sizes) for at in range(sizes[group])}
    assert {row.leaf: (row.subroot, row.root, row.proof_sha256) for row in found} == expected
    for row in found:
        assert row.verified == (row.id not in (3, 4)) == (row.folded_root == row.root)
        assert (row.folded_root is None) == (row.id == 4)


def test_odd_documents(spark):
    leaves = manifest.document_leaves(documents(spark).withColumn("n_chars", F.length("text")))
    found = manifest.Manifest(leaves).check(leaves).collect()
    assert len(found) == documents(spark).count() and all(row.verified for row in found)
    none = manifest.document_leaves(no_documents(spark).withColumn("n_chars", F.length("text")))
    assert manifest.Manifest(none).check(none).count() == 0
